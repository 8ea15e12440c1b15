"""Reference texts used to train the licence classifier and check its predictions."""

UNKNOWN = "unknown"

# Standard notices and distinctive clauses of public licences, keyed by licence family.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "https://creativecommons.org/licenses/by/3.0/",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "https://creativecommons.org/licenses/by-sa/3.0/",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial License.",
        "https://creativecommons.org/licenses/by-nc/3.0/",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives License.",
        "https://creativecommons.org/licenses/by-nd/3.0/",
    ),
    "public-domain": (
        "Dedicated to the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
        "https://creativecommons.org/publicdomain/zero/1.0/",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Sentences that share vocabulary with the notices but grant none of the licences above.
HARD_NEGATIVES = (
    "Licensed under the Eclipse Public License, version 2.0.",
    "Released under the Artistic License.",
    "This project is licensed under the terms of a custom license.",
    "SPDX-License-Identifier: Zlib",
    "The premises are licensed under the local act.",
    "The files were released under the freedom of information rules.",
    "You may obtain a copy of your driving license at the office.",
    "The museum is open to the general public, free of charge.",
    "The report on human rights is now in the public eye.",
    "All seats are reserved, and all rights and duties are listed below.",
    "She studied at MIT and worked on the Apache web server.",
    "A gnu is a large antelope, and the lesser kudu is a smaller one.",
    "The commons were a creative place, without attribution to any person.",
    "Permission is granted to park in the yard, provided that the gate is shut.",
    "Version 3 of this software was published by the foundation, and version 4.0 is to follow.",
    "The domain is subject to the terms of use at https://example.org/terms/",
    "Smoking is strictly prohibited in this part of the building.",
)
