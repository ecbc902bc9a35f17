"""Reference data for licence detection: aliases and standard notices for each licence family,
plus hard negative examples."""

# Names used to refer to each licence family.
LICENSE_ALIASES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": ["Apache License, Version 2.0", "Apache Software License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "GFDL": ["GNU Free Documentation License", "GNU FDL", "GFDL-1.3"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "ISC": ["ISC License", "ISC"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPLv3"],
    "MIT": ["MIT License", "Expat License", "MIT"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "proprietary": ["proprietary license"],
    "public-domain": ["CC0 1.0 Universal", "CC0", "Unlicense"],
}

# Templates for notices that reference a licence by name.
REFERENCE_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This project is made available under a {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {}General Public License as published by the Free Software Foundation."
)

# Opening sentences of the licence texts and their standard headers.
GRANTS = {
    "AGPL": [_GNU_GRANT.format("Affero ")],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License."
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met."
    ],
    "GFDL": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License."
    ],
    "GPL": [_GNU_GRANT.format("")],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted."
    ],
    "LGPL": [_GNU_GRANT.format("Lesser ")],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction."
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}

# Sentences that share vocabulary with notices but do not grant any known licence.
HARD_NEGATIVES = [
    "She studied at MIT before she moved to Berkeley.",
    "The Apache server was upgraded to version 2.0.",
    "You need a license to drive on a public road.",
    "He was released under the terms of the treaty.",
    "The restaurant is licensed to serve wine.",
    "All seats are reserved, and human rights are universal.",
    "The general public is welcome at the creative writing class.",
    "The gnu is a large antelope, and the lesser kudu a small one.",
    "Mozilla released a new version of its free software.",
    "This work is distributed over several machines.",
    "The source code and the documentation are available on request.",
    "Send it by mail and cc the office by 4.0 hours at the latest.",
    "The domain is governed by an international foundation.",
    "Licensed under the terms of a separate agreement.",
    "This work is licensed under the Example Community License, version 3.",
    "Released under the Open Data License.",
    "License: see the file that comes with this project.",
    "SPDX-License-Identifier: Zlib",
]


def templates() -> dict[str, list[str]]:
    """Return each family's notices: every alias in every reference template, plus its grants."""
    return {
        family: [
            template.format(alias)
            for alias in aliases
            for template in REFERENCE_TEMPLATES
        ]
        + GRANTS.get(family, [])
        for family, aliases in LICENSE_ALIASES.items()
    }
