"""Default reference texts for licence detection, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# Full texts of the short licences.
FULL_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n{_BSD_ENDORSEMENT}\n{_BSD_DISCLAIMER}",
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}.\n{_ISC_DISCLAIMER}",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
}

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version
{} of the License, or (at your option) any later version."""

# Standard per-file headers of the long licences.
FILE_HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0""",
    "GPL-2.0": _GPL_HEADER.format(2),
    "GPL-3.0": _GPL_HEADER.format(3),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/.""",
}

# Digests of the canonicalised official texts of the long licences, keyed by (id, prefix, length).
# Where a licence has two entries, the shorter omits the appendix on how to apply the licence.
LONG_LICENSES = {
    ("Apache-2.0", "apachelicens", 8286): (
        "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6"
    ),
    ("Apache-2.0", "apachelicens", 7441): (
        "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9"
    ),
    ("BSD-3-Clause", "redistributi", 1148): (
        "fad79cba3e77e83e69641bd7d3dd8ee15938439023e379b5bbcc829d32bb49d3"
    ),
    ("CC0-1.0", "creativecomm", 5605): (
        "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336"
    ),
    ("GFDL-1.2", "gnufreedocum", 16264): (
        "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de"
    ),
    ("GFDL-1.3", "gnufreedocum", 18282): (
        "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723"
    ),
    ("GPL-2.0", "gnugeneralpu", 14139): (
        "6b0593b5fafa9ab7a6f7dbaabdb9ef339a4011dafc15d1a157cd626b5adac273"
    ),
    ("GPL-2.0", "gnugeneralpu", 11978): (
        "7a0458ed51d60e724cfadc3200b020e3bd9c6637fba52c6a82c59865262eab38"
    ),
    ("GPL-3.0", "gnugeneralpu", 27721): (
        "2fe58acda8859c9d9cf46f53ea713acce089c9fab234ea62bec59dbef9594004"
    ),
    ("GPL-3.0", "gnugeneralpu", 25728): (
        "6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d"
    ),
    ("LGPL-2.1", "gnulessergen", 20815): (
        "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb"
    ),
    ("LGPL-2.1", "gnulessergen", 19301): (
        "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40"
    ),
    ("LGPL-3.0", "gnulessergen", 5874): (
        "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"
    ),
    ("MPL-1.1", "mozillapubli", 18662): (
        "a7dad95978f506c642d3935585e0a33d63e1b2284ee8a87044178d7029154dc4"
    ),
    ("MPL-2.0", "mozillapubli", 11917): (
        "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61"
    ),
}

# Licence aliases used in titles and notices, in addition to the SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["Simplified BSD License"],
    "BSD-3-Clause": ["New BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [],
    "CC-BY-NC-SA-4.0": [],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": [],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
}

# Parts of a one-sentence notice: subject, verb and preposition, followed by the licence name.
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
]
_NOTICE_VERBS = ["licensed", "released", "distributed", "available"]
_NOTICE_PREPOSITIONS = ["under", "under a", "under the", "under the terms of the"]

# Variant spellings mapped to their canonical forms. Matched in lower case with spaces removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Also matched across line breaks: with spaces removed, "Program means" contains "programme" too.
EQUIVALENT_PHRASES = {"copyrightowner": "copyrightholder", "programme": "program"}


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for full texts (with and without a title) and notices."""
    yield from FULL_TEXTS.items()
    yield from FILE_HEADERS.items()
    for license_id, aliases in LICENSE_NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in (license_id, f"{license_id} License", *aliases):
            if license_id in FULL_TEXTS:
                for title in (name, f"The {name}"):
                    yield license_id, f"{title}\n{FULL_TEXTS[license_id]}"
            for parts in product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_PREPOSITIONS, [name]
            ):
                yield license_id, " ".join(parts)
