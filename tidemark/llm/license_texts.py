"""Wordings of well-known licences: notices, standard headers and full texts.

Words in square brackets tell a licence apart from others with a like wording.
They must stand in a passage as they are; all other words may vary a little.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

#: The usual notice of each licence. A name without a version stands for a notice that gives none.
NOTICES = {
    "Apache": "Licensed under the [Apache License]",
    "Apache-1.1": "Licensed under the [Apache License, Version 1.1]",
    "Apache-2.0": "Licensed under the [Apache License, Version 2.0]",
    "BSD": "Released under the [BSD License]",
    "BSD (grant)": "Redistribution and use in source and [binary forms], with or without modification, are permitted provided that the following conditions are met",
    "BSD-2-Clause": "Released under the [BSD 2-Clause] License",
    "BSD-3-Clause": "Released under the [BSD 3-Clause] License",
    "BSL-1.0": "Distributed under the [Boost Software License], Version 1.0",
    "GPL": "This work is licensed under the [GNU General Public License]",
    "ISC": "Released under the [ISC License]",
    "LGPL": "This work is licensed under the [GNU Lesser General Public License]",
    "MIT": "Released under the [MIT] License",
    "MIT (grant)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and [associated documentation files]",
    "MIT-0": "Released under the [MIT-0] License",
    "MPL": "Licensed under the [Mozilla Public License]",
}

_SOFTWARE_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and [associated
documentation files] (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""
_BSD = """Redistribution and use in source and [binary forms], with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote]
products derived from this software without specific prior written permission."""
_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is hereby granted"
_ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Texts and headers that are short enough to stand here.
TEXTS = [
    ("MIT", f"{_MIT}, subject to the following conditions: The above copyright notice and this permission notice [shall be included] in all copies or substantial portions of the Software. {_SOFTWARE_AS_IS}"),
    ("MIT-0", f"{_MIT}. {_SOFTWARE_AS_IS}"),
    ("BSD-2-Clause", f"{_BSD} {_BSD_AS_IS}"),
    ("BSD-3-Clause", f"{_BSD} 3. {_BSD_NAMES} {_BSD_AS_IS}"),
    ("BSD-4-Clause", f"{_BSD} 3. [All advertising materials] mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization. 4. {_BSD_NAMES} {_BSD_AS_IS}"),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice [appear in all copies]. {_ISC_AS_IS}"),
    ("0BSD", f"{_ISC}. {_ISC_AS_IS}"),
    (
        "Unlicense",
        """This is free and unencumbered software released into the [public domain]. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    (
        "MPL-1.1",
        """The contents of this file are subject to the [Mozilla Public License Version 1.1] (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/""",
    ),
    (
        "Apache-2.0",
        """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    ),
    ("Apache-2.0", "Licensed under the [Apache License 2.0]"),
    ("Apache-2.0", "Licensed under the [Apache 2.0] License"),
    ("BSD-2-Clause", "Released under the [2-Clause BSD] License"),
    ("BSD-3-Clause", "Released under the [3-Clause BSD] License"),
    ("CC0-1.0", "Released under [CC0 1.0]"),
    ("Unlicense", "Released under the [Unlicense]"),
    *((f"MPL-{x}", f"Licensed under the [Mozilla Public License, {v}{x}]") for x in ("1.1", "2.0") for v in ("Version ", "v. ", "v", "")),
]

#: Files with full texts, and the title that each of them starts with.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

_GNU = [
    ("GPL", "General", ("1", "2", "3")),
    ("LGPL", "Library General", ("2",)),
    ("LGPL", "Lesser General", ("2.1", "3")),
    ("AGPL", "Affero General", ("3",)),
]
_CC = {"BY": ("Attribution",), "NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"), "ND": ("NoDerivatives", "No Derivatives", "NoDerivs")}


def gnu_notices() -> list[tuple[str, str]]:
    """Notices and standard headers of the GNU licences, for each version."""
    found = []
    for short, kind, versions in _GNU:
        full = f"GNU {kind} Public License"
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            found.append((name, f"This work is licensed under the [{full}, version {version}]"))
            for called, v in product((full, f"GNU {short}", short), ("version ", "v", "")):
                found.append((name, f"Licensed under the [{called} {v}{version}]"))
            found += [(name, f"Licensed under the [{gnu}{short}v{version}]") for gnu in ("", "GNU ")]
            start = f"This program is free software: you can redistribute it and/or modify it under the terms of the [{full}] as published by the Free Software Foundation, either [version {version}] of the License"
            later = ", or (at your option) any later version."
            rest = f"This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {full} for more details. You should have received a copy of the {full} along with this program."
            found += [(name, start), (name, start + later), (name, f"{start}{later} {rest}")]
            found.append((name, f"you can redistribute it and/or modify it under the terms of the [{full} version {version}] as published by the Free Software Foundation"))
    return found


def creative_commons_notices() -> list[tuple[str, str]]:
    """Notices of the Creative Commons licences, for each version and each set of conditions."""
    found = []
    for kinds, version in product(("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), ("1.0", "2.0", "2.5", "3.0", "4.0")):
        name = f"CC-{kinds}-{version}"
        found.append((name, f"Licensed under [CC {kinds} {version}]"))
        for words in product(*(_CC[x] for x in kinds.split("-"))):
            found.append((name, f"This work is licensed under a [Creative Commons {'-'.join(words)} {version}] International License"))
    return found


def wordings() -> list[tuple[str, str, str | None]]:
    """All known wordings as (licence, wording, title); a full text has a title instead of words in brackets."""
    short = [*NOTICES.items(), *TEXTS, *gnu_notices(), *creative_commons_notices()]
    names = {name for name, _ in short if " " not in name} | set(TITLES)
    short += [(name, f"SPDX-[License-Identifier: {name}]") for name in sorted(names) if name[-1].isdigit() or name in ("MIT", "ISC", "Unlicense") or "Clause" in name]
    folder = files("tidemark.llm") / "licenses"
    full = [(name, (folder / f"{name}.txt").read_text(encoding="utf-8"), title) for name, title in TITLES.items()]
    return [*((name, text, None) for name, text in short), *full]
