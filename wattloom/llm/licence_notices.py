"""Standard wording of common licences, used to build the licence classifier's training examples and templates."""

from __future__ import annotations

UNKNOWN_FAMILY = "unknown"

# The conditions that Creative Commons licences combine, and the versions of those licences.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _creative_commons_names(code: str) -> list[str]:
    title = "Creative Commons " + "-".join(_CC_TERMS[term] for term in code.split("-"))
    # "cc by" alone would match ordinary prose.
    short_name = f"CC {code}" if "-" in code else f"CC {code} License"
    versioned_names = [f"CC {code} {version}" for version in _CC_VERSIONS]
    return [
        short_name,
        *versioned_names,
        title,
        f"{title} 4.0 International License",
        f"creativecommons.org/licenses/{code}",
    ]


def _gnu_names(code: str, title: str, *versions: str) -> list[str]:
    short_names = [
        name
        for version in versions
        for name in (f"{code}-{version}", f"{code}v{version.removesuffix('.0')}")
    ]
    return [
        title,
        f"{title}, version {versions[0].removesuffix('.0')}",
        f"GNU {code}",
        *short_names,
    ]


# Names used for each licence family in notices. The last entry lists licences outside the known families.
LICENCE_NAMES = {
    "Apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
        "apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "MIT License",
        "MIT Licence",
        "Expat License",
        "MIT/X11 License",
        "opensource.org/licenses/MIT",
    ],
    "ISC": ["ISC License", "ISC Licence"],
    "BSD": [
        "BSD License",
        "BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Simplified BSD Licence",
    ],
    "GPL": _gnu_names("GPL", "GNU General Public License", "2.0", "3.0"),
    "LGPL": [
        *_gnu_names("LGPL", "GNU Lesser General Public License", "2.1", "3.0"),
        "GNU Library General Public License",
    ],
    "AGPL": [
        *_gnu_names("AGPL", "GNU Affero General Public License", "3.0"),
        "Affero GPL",
    ],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    **{
        f"CC-{code}": _creative_commons_names(code)
        for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
    },
    "public-domain": [
        "CC0 1.0 Universal",
        "CC0-1.0",
        "Unlicense",
        "Creative Commons Zero",
    ],
    UNKNOWN_FAMILY: [
        "Eclipse Public License, version 2.0",
        "Artistic License 2.0",
        "Boost Software License",
        "European Union Public Licence",
        "Open Government Licence, version 3.0",
        "same license as the original",
    ],
}

# Sentence templates for notices that name their licence.
NOTICE_TEMPLATES = [
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This program is free software, distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Copyright (c) the authors. Use of this source code is governed by the {} that can be found in the LICENSE file.",
]

# Clauses that identify a family without naming it. The last entry holds hard negatives: prose that resembles a notice.
LICENCE_CLAUSES = {
    "Apache": ["You may not use this file except in compliance with the License."],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions",
        "SPDX-License-Identifier: MIT",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "SPDX-License-Identifier: ISC",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
    ],
    "MPL": [
        "If a copy of the MPL was not distributed with this file, You can obtain one"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
    UNKNOWN_FAMILY: [
        "A driving license must be renewed every ten years.",
        "The general public was not admitted.",
        "All seats are reserved.",
        "All people have equal rights.",
        "They studied at MIT and worked on version 2.0 of an Apache server.",
        "The creative team met in the commons.",
    ],
}

# Templates for the text that may surround a clause in its paragraph.
CLAUSE_TEMPLATES = [
    "{}",
    "Copyright (c) the authors. {}",
    "© The publisher and its partners. {}",
    "{} See the accompanying file for details.",
    "Notice: {}",
    "{} Contact us with any questions.",
    "About this page. {} Last updated in May.",
    "Terms of use. Privacy. {}",
]


def generate_labelled_notices() -> list[tuple[str, str]]:
    """Return ``(family, text)`` pairs for each name in each notice template and each clause in each clause template.

    Both halves of a long clause are also included, because line breaks often split it.
    """
    clauses = {
        family: [part for clause in phrases for part in _augment_with_halves(clause)]
        for family, phrases in LICENCE_CLAUSES.items()
    }
    return [
        (family, template.format(phrase))
        for phrases_by_family, text_templates in (
            (LICENCE_NAMES, NOTICE_TEMPLATES),
            (clauses, CLAUSE_TEMPLATES),
        )
        for family, phrases in phrases_by_family.items()
        for phrase in phrases
        for template in text_templates
    ]


def templates() -> list[tuple[str, str]]:
    """Return the names and clauses of the known families as ``(family, text)`` pairs."""
    entries = [*LICENCE_NAMES.items(), *LICENCE_CLAUSES.items()]
    return [
        (family, phrase)
        for family, phrases in entries
        if family != UNKNOWN_FAMILY
        for phrase in phrases
    ]


def _augment_with_halves(clause: str) -> list[str]:
    words = clause.split()
    midpoint = len(words) // 2
    return (
        [clause, " ".join(words[:midpoint]), " ".join(words[midpoint:])]
        if midpoint >= 7
        else [clause]
    )
