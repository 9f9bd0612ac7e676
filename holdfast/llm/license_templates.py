"""Templates used to train the licence classifier and verify its predicted families."""

# Class labels for paragraphs that are not licence notices, and for notices of an unlisted family.
NO_LICENSE = "none"
UNKNOWN = "unknown"

# Names, short notices and well-known sentences of public licences, by family.
TEMPLATES = {
    "apache": (
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    "bsd": (
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Distributed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU Affero General Public License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "The MIT License",
        "SPDX-License-Identifier: MIT",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "mpl": (
        "Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Synthetic examples for the other two classes. "Xxx" is a placeholder for an unlisted licence name.
COUNTEREXAMPLES = {
    UNKNOWN: (
        "Licensed under the Xxx License, Version 2.0",
        "Released under the Xxx License.",
        "Distributed under the terms of the Xxx Public License, version 1.0.",
        "This work is licensed under the Xxx Xxx License.",
        "This project is licensed under the terms of the Xxx license.",
        "SPDX-License-Identifier: Xxx-1.0",
    ),
    NO_LICENSE: (
        "The general public is free to use the library, subject to the following conditions.",
        "Version 2.0 of this software is released, and the source code is available.",
        "She reserved a table for all of us under the name of the foundation.",
        "You may not drive without a license, and any person can lose it.",
        "This work is part of a creative project on human rights.",
        "Er kommt mit dem Zug, mit 3 oder 4 Freunden.",
    ),
}
