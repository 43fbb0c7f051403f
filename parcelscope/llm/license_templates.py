"""Notices by which texts name their licence, by licence family.

Many licences share most of their wording, so each family also has its names:
a notice counts for it only if one of them occurs.
"""

NAMES = {
    "apache": ["apache"],
    "mit": ["mit", "hereby granted free"],
    "isc": ["isc", "with or without fee"],
    "gpl": ["gnu general public", "gpl"],
    "lgpl": ["lesser general public", "library general public", "lgpl"],
    "agpl": ["affero general public", "agpl"],
    "bsd": ["bsd", "redistribution and use in source"],
    "mpl": ["mozilla public", "mpl"],
    "epl": ["eclipse public", "epl"],
    "cc-by": ["cc by 4.0", "cc by 3.0", "commons attribution 4.0", "commons attribution 3.0"],
    "cc-by-sa": ["cc by sa", "commons attribution sharealike"],
    "cc-by-nd": ["cc by nd", "commons attribution noderivatives"],
    "cc-by-nc": ["cc by nc 4.0", "cc by nc 3.0", "attribution noncommercial 4.0", "attribution noncommercial 3.0"],
    "cc-by-nc-sa": ["cc by nc sa", "attribution noncommercial sharealike"],
    "cc-by-nc-nd": ["cc by nc nd", "attribution noncommercial noderivatives"],
}

_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the "
               "GNU {}General Public License as published by the Free Software Foundation")
_CC_HEADER = "This work is licensed under a Creative Commons {} 4.0 International License."

NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without "
        "restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        _GNU_HEADER.format(""),
        "SPDX-License-Identifier: GPL",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        _GNU_HEADER.format("Lesser "),
        "SPDX-License-Identifier: LGPL",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        _GNU_HEADER.format("Affero "),
        "SPDX-License-Identifier: AGPL",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Distributed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse "
        "Public License 2.0",
        "Distributed under the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", _CC_HEADER.format("Attribution")],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", _CC_HEADER.format("Attribution-ShareAlike")],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", _CC_HEADER.format("Attribution-NoDerivatives")],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", _CC_HEADER.format("Attribution-NonCommercial")],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", _CC_HEADER.format("Attribution-NonCommercial-ShareAlike")],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", _CC_HEADER.format("Attribution-NonCommercial-NoDerivatives")],
}
