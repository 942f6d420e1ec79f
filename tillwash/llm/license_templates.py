"""License notice templates, identified by SPDX identifier where one exists."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Usage categories, ordered from least to most restrictive.
USAGES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseTemplate(NamedTuple):
    """One text variant of a license notice. Matching ignores case and punctuation."""

    license: str
    usage: str
    text: str


# The operative paragraphs of the short licenses and the standard headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_LICENSE_TEXTS = {
    ("MIT", "permissive"): ["MIT License", _MIT],
    ("ISC", "permissive"): ["ISC License", _ISC],
    ("BSD-2-Clause", "permissive"): ["BSD 2-Clause License", _BSD_2_CLAUSE],
    ("BSD-3-Clause", "permissive"): [
        "BSD 3-Clause License",
        f"{_BSD_2_CLAUSE} {_BSD_THIRD_CLAUSE}",
    ],
    ("Apache-2.0", "permissive"): [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        _APACHE_HEADER,
    ],
    ("MPL-2.0", "copyleft"): ["Mozilla Public License, Version 2.0", _MOZILLA_HEADER],
    ("Unlicense", "public_domain"): [_UNLICENSE],
    ("CC0-1.0", "public_domain"): ["CC0 1.0 Universal", "CC0 Public Domain Dedication"],
}

_GNU_LICENSES = {
    ("GPL", "GNU General Public License"): ["2.0", "3.0"],
    ("LGPL", "GNU Lesser General Public License"): ["2.1", "3.0"],
    ("AGPL", "GNU Affero General Public License"): ["3.0"],
}

_CREATIVE_COMMONS_TERMS = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
]


def _iter_license_texts() -> Iterator[tuple[str, str, list[str]]]:
    for (license_id, usage), texts in _LICENSE_TEXTS.items():
        yield license_id, usage, texts
    for (short_name, name), versions in _GNU_LICENSES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            header = _GNU_HEADER.format(name=name, version=short_version)
            texts = [
                f"{name}, version {short_version}",
                f"{name} v{short_version}",
                header,
            ]
            yield f"{short_name}-{version}", "copyleft", texts
    for (terms, name, usage), version in product(
        _CREATIVE_COMMONS_TERMS, ["3.0", "4.0"]
    ):
        texts = [f"CC {terms} {version}", f"Creative Commons {name} {version}"]
        yield f"CC-{terms}-{version}", usage, texts


TEMPLATES = (
    *[
        LicenseTemplate(license_id, usage, text)
        for license_id, usage, texts in _iter_license_texts()
        for text in [*texts, f"SPDX-License-Identifier: {license_id}"]
    ],
    LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved."),
)

# Prefilter: text without any of these cues is skipped. Every template contains at least one.
CUE_PATTERN = (
    r"licen[sc]|copyright|rights\W+reserved|permission|redistribut|public\W+domain"
    r"|creative\W+commons|\bcc\W{0,3}(?:by|0)\b"
)

# Words that indicate a different license or negate a grant. A match must not add or omit them.
DISTINGUISHING_WORDS = frozenset(
    "affero lesser library nc nd sa noderivatives noncommercial sharealike commercial"
    " no non not never neither nor only except without".split()
)
