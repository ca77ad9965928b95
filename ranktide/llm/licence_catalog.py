"""Catalog of supported licence families, and labelled training examples generated from their texts."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

UNKNOWN = "unknown"
RESERVED = "all-rights-reserved"

_LINE_WORDS = 14


class LicenceFamily(NamedTuple):
    """The names used to cite a licence family, and passages from its standard texts."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


def _gnu_notices(*names: str) -> tuple[str, ...]:
    """Build the shared GNU notice for each name, so the classifier learns to distinguish them by name alone."""
    return tuple(
        f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        "published by the Free Software Foundation"
        for name in names
        for work_type in ("program", "library")
    )


# Names of well-known licences, and short passages from their published texts and notices.
FAMILIES = {
    "Apache": LicenceFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
            "Apache Licence",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        ),
    ),
    "MIT": LicenceFamily(
        ("MIT License", "MIT Licence", "Expat License", "MIT-style license"),
        (
            "License: MIT",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "BSD": LicenceFamily(
        (
            "BSD License",
            "BSD Licence",
            "BSD-3-Clause",
            "BSD-2-Clause",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC License", "ISC Licence"),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    "GPL": LicenceFamily(
        (
            *(
                "GNU General Public License",
                "GNU General Public License, version 3",
                "GNU General Public Licence",
            ),
            *(
                "GNU GPL",
                "GPL-3.0",
                "GPL-2.0",
                "GPL v3",
                "GPL v2",
                "GPLv3 license",
                "GPLv2 license",
                "GPL license",
            ),
        ),
        _gnu_notices("GNU General Public License"),
    ),
    "LGPL": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-3.0",
            "LGPL-2.1",
        ),
        _gnu_notices(
            "GNU Lesser General Public License", "GNU Library General Public License"
        ),
    ),
    "AGPL": LicenceFamily(
        (
            "GNU Affero General Public License",
            "GNU AGPL",
            "AGPL-3.0",
            "AGPL v3",
            "AGPLv3 license",
        ),
        _gnu_notices("GNU Affero General Public License"),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "CC-BY": LicenceFamily(
        (
            *("CC BY 4.0", "CC BY 3.0", "CC BY 2.0"),
            *(
                "Creative Commons Attribution 4.0",
                "Creative Commons Attribution License",
            ),
        )
    ),
    "CC-BY-SA": LicenceFamily(
        (
            *("CC BY-SA", "CC BY-SA 4.0", "CC BY-SA 3.0"),
            *("Creative Commons Attribution-ShareAlike", "Attribution-Share Alike"),
        )
    ),
    "CC-BY-ND": LicenceFamily(
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "Creative Commons Attribution-NoDerivatives",
            "Attribution-NoDerivs",
        )
    ),
    "CC-BY-NC": LicenceFamily(
        (
            *(
                "CC BY-NC",
                "CC BY-NC 4.0",
                "CC BY-NC-SA 4.0",
                "CC BY-NC-ND 3.0",
                "Attribution-Non-Commercial",
            ),
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
        )
    ),
    "public-domain": LicenceFamily(
        ("CC0 1.0", "CC0 license", "Creative Commons Zero", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
    RESERVED: LicenceFamily(
        (),
        (
            *(
                "All rights reserved.",
                "Alle Rechte vorbehalten.",
                "Tous droits réservés.",
            ),
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced in any form without the prior written permission",
        ),
    ),
}

# Templates for citing a licence by name, and for embedding a passage in typical synthetic context.
_CITATION_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {} License.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}. See the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "You can redistribute it and/or modify it under the terms of the {}.",
    "Copyright 2020 The Authors. All rights reserved. Use of this source code is governed by the {}.",
)
_CONTEXT_TEMPLATES = (
    "{}",
    "Copyright (c) 2019 Example Ltd. {}",
    "© 2021 Example Media, Inc. {}",
    "{} Contact us for more information.",
    "Copyright 2020 The Authors. {}",
)

# Hard negatives: fictional licences, and sentences that only resemble a notice from a known family.
_OTHER_NAMES = (
    *(
        "Example Community License",
        "Example Public License, Version 2.0",
        "General Terms and Conditions",
    ),
    *(
        "End User Licence Agreement",
        "Open Example Data Licence 4.0",
        "Example Software License, version 3",
    ),
)
_HARD_NEGATIVES = (
    "You need a valid driving license to rent a car, and a fishing licence for the lake.",
    "The bar is licensed under state law to serve drinks.",
    "They studied at MIT and later worked on free software.",
    "Das Paket wird mit einer Anleitung geliefert.",
    "The Apache web server was released in version 2.0 that year.",
    "The general public was not told, and the prisoners were released under the new terms.",
    "All seats are reserved, and all rights of way stay open.",
    "The GNU tools also run on BSD systems and with the Mozilla browser.",
    "Permission is required to copy the keys of this building.",
    "Creative people meet on the commons, and attribution of the painting is disputed.",
    "Register a public domain name for this work before the program starts.",
    "Send a copy by mail, with the office in cc, by 4 o'clock.",
    *_gnu_notices("Example Community License"),
)


def catalog_examples(
    families: Mapping[str, LicenceFamily],
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, family) examples: names in every citation template, and passages in full and as wrapped lines.

    A line that appears in the passages of several families is ambiguous, so it is labelled ``UNKNOWN``.
    """
    for family, (names, passages) in {
        **families,
        UNKNOWN: LicenceFamily(_OTHER_NAMES, _HARD_NEGATIVES),
    }.items():
        yield from (
            (template.format(name), family)
            for name in names
            for template in _CITATION_TEMPLATES
        )
        for passage in passages:
            yield from (
                (template.format(passage), family) for template in _CONTEXT_TEMPLATES
            )
            words = passage.split()
            for start in range(0, len(words) - _LINE_WORDS + 1, 2):
                line = " ".join(words[start : start + _LINE_WORDS])
                family_count = sum(
                    any(line in text for text in entry.passages)
                    for entry in families.values()
                )
                yield line, UNKNOWN if family_count > 1 else family
