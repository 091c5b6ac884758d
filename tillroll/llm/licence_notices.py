"""Training and reference texts for licence detection: public notice templates by family, and hard negatives."""

# Standard notices, opening clauses and identifiers of widely used licences.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "BSD": [
        "Distributed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause Simplified License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "GPL": [
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the GNU LGPL v3.",
        "SPDX-License-Identifier: LGPL-3.0-only",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "public-domain": [
        "This work is marked with CC0 1.0 Universal.",
        "This work has been dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
}

# Sentences that share vocabulary with the notices but neither grant nor reserve any rights.
HARD_NEGATIVES = [
    "She studied at MIT and then moved to the coast.",
    "Er kommt mit dem Zug und bleibt mit uns in der Stadt, alle sind da.",
    "The Apache people have lived in the region for centuries.",
    "Restart the Apache server after you modify this file.",
    "You must be licensed to drive, and a license can be renewed free of charge.",
    "The restaurant is licensed under the local rules for public houses.",
    "The prisoner was released under the terms of an amnesty.",
    "Version 2.0 of this program was released later than version 3.0 of the library.",
    "The general public may not use this road without a permit.",
    "All seats are reserved, and all members have the same rights.",
    "The gnu is a large antelope, and the lesser kudu a small one.",
    "A creative writing group meets in the commons at 4.",
    "This work has been published by the foundation in an international journal.",
    "The source of the river is subject to the following conditions of the soil.",
    "Mozilla makes free software, and its domain is known to the public.",
    "The engine of 250 cc was replaced by a larger one.",
    "Tous les jours, les droits de douane sont payés.",
    "Todos los días hablan de los derechos humanos.",
]
