"""Sample lattice paths without replacement using A* search over Gumbel-perturbed scores.

Adding Gumbel noise to the log probability of every path and taking the top k draws k paths without
replacement (Kool, van Hoof and Welling, 2019). The noise is sampled lazily, top-down
(Maddison, Tarlow and Minka, 2014): each agenda entry represents all paths that share a prefix,
and its priority is their maximum perturbed score. The lattice's backward pass is an exact
heuristic, so the search never backtracks: each popped entry produces the next sample.
"""

import math
from typing import NamedTuple

import numpy as np

from marketloom.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from marketloom.llm.lattice import Lattice

# Path steps to evaluate initially, and the relative log probability cutoff for ignoring the rest.
INITIAL_STEPS = 200
NEGLIGIBLE_LOG_THRESHOLD = -40.0


class Sample(NamedTuple):
    edges: np.ndarray
    log_prob: float


class Branch(NamedTuple):
    """The set of paths that start with `prefix` and leave `node` by an edge not in `barred`."""

    priority: float
    prefix: np.ndarray
    node: int
    barred: tuple[int, ...]


class GumbelSearch:
    """Search state for one text, where `words` is its range of word indices in the lattice."""

    def __init__(self, lattice: Lattice, words: range, seed: int, samples: int):
        self.lattice = lattice
        self.words = words
        self.wanted = samples
        self.random = np.random.Generator(np.random.PCG64(seed))
        self.found: list[Sample] = []
        empty_path = np.empty(0, np.int64)
        if words:
            self.agenda = [
                Branch(
                    self.random.gumbel(), empty_path, lattice.word_starts[words[0]], ()
                )
            ]
        else:
            self.agenda = []
            self.found = [Sample(empty_path, 0.0)]

    def advance(self, walk: np.ndarray, walk_offsets: np.ndarray) -> None:
        """Pop the highest-priority branch and complete its path to produce the next sample.

        Within a branch, the argmax path is distributed as an ordinary random path. Only the rest of
        the current word is therefore sampled here, and later words come from a fresh random `walk`.
        """
        lattice, branch = self.lattice, self.agenda.pop(0)
        word_edges = [self._draw(branch.node, branch.barred)]
        while (node := lattice.target[word_edges[-1]]) >= 0:
            word_edges.append(self._draw(node, ()))
        next_word = (
            self.words.start + np.count_nonzero(lattice.target[branch.prefix] < 0) + 1
        )
        suffix = walk[walk_offsets[next_word] : walk_offsets[self.words.stop]]
        path = np.concatenate([branch.prefix, word_edges, suffix])
        self.found.append(Sample(path, float(lattice.log_chance[path].sum())))
        self._push_turnings(branch, path)

    def log_inclusion(self, sample: Sample) -> float:
        """Return the log inclusion probability of `sample`, given the top remaining perturbed score.

        Weighting each sample by probability / inclusion probability makes sums over them unbiased.
        """
        if not self.agenda:
            return 0.0
        margin = sample.log_prob - self.agenda[0].priority
        return (
            margin
            if margin < -30
            else math.log(-math.expm1(-math.exp(min(margin, 30))))
        )

    def _open_edges(self, node: int, excluded: tuple[int, ...]) -> dict[int, float]:
        start, stop = self.lattice.first[node : node + 2].tolist()
        edge_probs = enumerate(self.lattice.chance[start:stop].tolist(), start)
        return {edge: prob for edge, prob in edge_probs if edge not in excluded}

    def _draw(self, node: int, excluded: tuple[int, ...]) -> int:
        edge_probs = self._open_edges(node, excluded)
        remaining_mass = self.random.random() * sum(edge_probs.values())
        for edge, prob in edge_probs.items():
            remaining_mass -= prob
            if remaining_mass < 0:
                break
        return edge

    def _push_turnings(self, branch: Branch, path: np.ndarray) -> None:
        """Enqueue a branch diverging at each new step of `path`, with a lower perturbed score."""
        # Only this many branches can still be popped or become the threshold.
        capacity = self.wanted + 1 - len(self.found)
        start = len(branch.prefix)
        log_masses = self._turning_masses(branch, path, capacity)
        perturbed_scores = log_masses + self.random.gumbel(size=len(log_masses))
        top_indices = np.argsort(-perturbed_scores)[:capacity]
        priorities = -np.logaddexp(-branch.priority, -perturbed_scores[top_indices])
        for step, priority in zip((start + top_indices).tolist(), priorities.tolist()):
            if priority > -math.inf:
                edge = int(path[step])
                excluded = (*branch.barred, edge) if step == start else (edge,)
                self.agenda.append(
                    Branch(priority, path[:step], self.lattice.source[edge], excluded)
                )
        self.agenda = sorted(self.agenda, key=lambda entry: -entry.priority)[:capacity]

    def _turning_masses(
        self, branch: Branch, path: np.ndarray, capacity: int
    ) -> np.ndarray:
        """Return the log probability of following `path` up to each new step and diverging there.

        It decays fast enough along a path that later steps can be skipped: their combined
        probability of ranking in the top `capacity` is below the resolution of a random double.
        """
        start = len(branch.prefix)
        steps = INITIAL_STEPS + capacity
        excluded = (*branch.barred, int(path[start]))
        while True:
            log_probs = self.lattice.log_chance[path[: start + steps]]
            cum_log_probs = log_probs.cumsum()
            diverge_probs = np.maximum(-np.expm1(log_probs[start:]), 0)
            diverge_probs[0] = sum(self._open_edges(branch.node, excluded).values())
            with np.errstate(divide="ignore"):
                log_masses = (cum_log_probs - log_probs)[start:] + np.log(diverge_probs)
            if (
                start + steps >= len(path)
                or cum_log_probs[-1]
                < np.sort(log_masses)[-capacity] + NEGLIGIBLE_LOG_THRESHOLD
            ):
                return log_masses
            steps *= 4


def search_texts(
    lattice: Lattice, seeds: np.ndarray, samples: int
) -> list[GumbelSearch]:
    """Run one search per text. Each result depends only on that text and its seed."""
    bounds = lattice.word_offsets.tolist()
    lengths = np.diff(lattice.word_offsets)
    searches = [
        GumbelSearch(lattice, range(start, stop), seed, samples)
        for start, stop, seed in zip(bounds, bounds[1:], seeds.tolist())
    ]
    positions = concat_ranges(np.ones_like(lengths), lengths).astype(np.uint64)
    states = mix64(np.repeat(seeds, lengths) + positions * GOLDEN_GAMMA)

    def draw_uniform(words: np.ndarray, step: int) -> np.ndarray:
        bits = mix64(states[words] + np.uint64((step + 1) * int(GOLDEN_GAMMA) % 2**64))
        return (bits >> np.uint64(11)).view(np.int64) * 2.0**-53

    for _ in range(samples):
        states = mix64(states)
        walk = lattice.walk(draw_uniform)
        for search in searches:
            if search.agenda:
                search.advance(*walk)
    return searches
