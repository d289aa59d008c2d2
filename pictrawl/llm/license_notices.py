"""Training data for the licence classifier: standard licence notices and hard negatives."""

# One-line notices and opening or characteristic sentences that declare each licence family.
NOTICES = {
    "mit": (
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache 2.0 License.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU GPL.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ),
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "Licensed under CC0 1.0 Universal.",
        "This work has been dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
        "without the prior written permission of the publisher.",
    ),
}

# Licence families grouped by their terms, from least to most restrictive for model training.
FAMILIES_BY_TERMS = {
    "permissive": ("public-domain", "mit", "bsd", "apache", "cc-by"),
    "copyleft": ("mpl", "lgpl", "gpl", "agpl", "cc-by-sa"),
    "restricted": ("cc-by-nd", "cc-by-nc", "proprietary"),
}

# The prefix of most one-line notices, and its paraphrases.
NOTICE_PREFIX = "Licensed under"
ALTERNATIVE_PREFIXES = (
    "Released under",
    "Distributed under",
    "Available under",
    "Published under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is licensed under",
    "This software is released under",
    "Text is available under",
)

# Synthetic sentences that share vocabulary with notices but declare none of the supported licences.
HARD_NEGATIVES = (
    "She studied at MIT and then moved to the coast.",
    "The Apache helicopter landed under the bridge.",
    "You need a license to drive a truck on a public road.",
    "The restaurant is licensed to sell wine under the new rules.",
    "Licensed under the laws of the state.",
    "Licensed under the Example Community License, version 1.0.",
    "Released under the terms of the agreement.",
    "All seats are reserved for the general public.",
    "All people have the same rights.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "Version 2.0 of the software was released in the spring.",
    "The creative director spoke in the House of Commons.",
    "The domain was opened to the public.",
    "Mozilla has published a new version of its browser.",
    "Permission is granted to leave early, free of charge.",
    "This program is free, and you can modify your plan at any time.",
)
