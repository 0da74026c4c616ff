"""Default templates for license detection: license texts, standard notices and license names."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text of at least three words that identifies ``license`` when ``min_coverage`` of its words match.

    Unless a full match is required, an excerpt of ``min_excerpt_words`` words also matches, regardless of coverage.
    """

    license: str
    kind: str
    text: str
    min_coverage: float = 0.8
    min_excerpt_words: int = 30


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Published texts of licenses short enough to be included in full, keyed by SPDX identifier.
LICENSE_TEXTS = {
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote
the original software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any source
distribution.""",
}

# Standard header notices used to apply a longer license to a work.
STANDARD_NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means.""",
}
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {title}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# Title and versions of each license family, keyed by SPDX identifier prefix.
_VERSIONED_TITLES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "Apache": ("Apache License", ("1.1", "2.0")),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
    "GPL": ("GNU General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_CODES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def default_templates() -> list[Template]:
    """Return the built-in templates. Texts and standard notices allow minor rewording; names must match in full."""
    gnu_notices = {
        f"{family}-{version}": _GNU_NOTICE.format(
            title=title, version=version.removesuffix(".0")
        )
        for family, (title, versions) in _VERSIONED_TITLES.items()
        if family.endswith("GPL")
        for version in versions
    }
    names = list(dict.fromkeys(_iter_license_names()))
    spdx_ids = dict.fromkeys(
        [*STANDARD_NOTICES, *(identifier for identifier, _ in names)]
    )
    return [
        *(
            Template(identifier, "text", text)
            for identifier, text in LICENSE_TEXTS.items()
        ),
        *(
            Template(identifier, "notice", text)
            for identifier, text in (STANDARD_NOTICES | gnu_notices).items()
        ),
        *(Template(identifier, "name", name, 1.0) for identifier, name in names),
        *(
            Template(identifier, "tag", f"SPDX-License-Identifier: {identifier}", 1.0)
            for identifier in spdx_ids
        ),
        Template("All-Rights-Reserved", "notice", "All rights reserved", 1.0),
    ]


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for identifier in LICENSE_TEXTS:
        yield identifier, f"the {identifier} License"
    for family, (title, versions) in _VERSIONED_TITLES.items():
        for version in versions:
            for version_prefix in ("version ", "v", ""):
                yield f"{family}-{version}", f"{title} {version_prefix}{version}"
                yield f"{family}-{version}", f"{title} {version_prefix}{version.removesuffix('.0')}"
    for code in _CREATIVE_COMMONS_CODES:
        terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        for version in _CREATIVE_COMMONS_VERSIONS:
            yield f"CC-{code}-{version}", f"CC {code} {version}"
            yield f"CC-{code}-{version}", f"Creative Commons {terms} {version}"
    yield "CC0-1.0", "CC0 1.0"
