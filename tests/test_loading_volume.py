"""Test that loading shuffles and stores IDs more compactly than text. The IDs are synthetic."""

from marketloom.ingest.deliveries import Delivery
from marketloom.ingest.loading import LOADED, Warehouse
from tests.support import make_shop_with_hashed_ids, traffic, write_csv_files


def test_load_shuffle_and_output_bytes_stay_below_input_size(spark, tmp_path):
    folder = write_csv_files(tmp_path / "input", make_shop_with_hashed_ids(20_000))
    input_bytes = sum(path.stat().st_size for path in (tmp_path / "input").iterdir())
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    with traffic(spark) as io_metrics:
        assert warehouse.load(Delivery.from_folder(spark, folder)) == LOADED
    assert warehouse.row_counts()["shop_orders"] == 20_000
    assert io_metrics["outputBytes"] < input_bytes
    assert io_metrics["shuffleWriteBytes"] < 0.65 * input_bytes
