"""Default licences for the licence scan: short texts in full, digests of long texts, and common notice templates."""

from collections.abc import Iterator
from itertools import product

# Standard licence texts, keyed by SPDX identifier in STANDARD_TEXTS.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

STANDARD_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
    "GPL-2.0": _GPL_HEADER.format(version=2),
    "GPL-3.0": _GPL_HEADER.format(version=3),
    "MPL-2.0": _MPL_HEADER,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Digests computed by `scan_licences` for the published texts of long licences. If an appendix follows "END OF TERMS
# AND CONDITIONS", the second digest excludes the appendix and the third also excludes that line.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": [
        "45932509c4efb0a0d123e788b6190fb88cd4f828cd0f04d11e70243e8ada3166",
        "65cdf8cb425cd3033bc094dadcd7de0eebdbc1228b49289580c6bfc0411e0f75",
        "73a663f703ddb85acdc5a8d09728ab2ce7b795a888ad14da4faee425a5b41802",
    ],
    "Artistic-1.0-Perl": [
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c"
    ],
    "CC0-1.0": ["3f9ef3dc2b126f1deab15deef5653df09f5d6642121f23795e9dc8903cb9c57c"],
    "GFDL-1.2": ["1a6fc6bb3844d52e7795e3bf7202a687bed12d3051aa7f33e91b09b8bb1faa9b"],
    "GFDL-1.3": ["3c393542a1ac584f2ba32d9bf432ca444d99cf710c07da0b12517928b79389e2"],
    "GPL-1.0": [
        "8c54d12cbf27236309a88593357023b0b251798569f57d763a51349d7b3c3f6e",
        "983e552ac10ae967208c640a58d4a9bb1b771498ceb3b90e2c47b89a8ba75669",
        "115ade2211ae2d4a7f37b2af9c16045007c97ba37fedc14f001dae649f6e6d1f",
    ],
    "GPL-2.0": [
        "0afa81124092908564ed189638116d64f259f000d3623b0b480bfc89ba86b528",
        "02ba2c2f254aaf713c1199285f3b7992314905e7d9e51c0cebe2d60fabf60926",
        "19757066ec7ea8a3267a2d846be0352b6030c1f512b14859cbc8a67b6fea30b4",
    ],
    "GPL-3.0": [
        "855be35f6fc69200c88726c912f617822f07597086bf8d5d478b13bfcdfcf54a",
        "8bbb184fe38cae9e226ec7c24b841f152ef471e21384cac495137940ab141723",
        "5b4056ce59fd84fca9aa5115a7a7f9b63647016c45a8425d4d1a10702d261728",
    ],
    "LGPL-2.0": [
        "42ae11ad86646e76f294e876ee1ffe06d316315706d154b1e08f8c66efcf3c52",
        "3a01433785db2b54def189b2ff31d0814cd0e468732f54a8452e0524a4c93f0f",
        "e593285cad003880ceb0ce738c0cca43dd67f00761569276e5bbd6549422c71e",
    ],
    "LGPL-2.1": [
        "41f4d7e27dd539fb6da42aff257851bdcd1bc0949a542df96892e4f240cc79e0",
        "a864aa225282ed7206f31f61cb6e89df47d564b4253fc697589711e63c1d2e65",
        "b44d8ff2dfb429461141ffafa4cbcdb0b785d89e3dd9ec60947aedb548746b64",
    ],
    "LGPL-3.0": ["c5827aee274a62149a79a22556f6bc4ef548bb510b8012aa1af0367cf43ab513"],
    "MPL-1.1": ["567101c657f99f27794124733b36fa27c9bccf2be70d2cef6282e49ed297535f"],
    "MPL-2.0": ["612f3d54bc6165dc8e36cefabd668f5af0b1f3e4c8de2fb8c81b9b07bb96aaa4"],
}

# Creative Commons licence elements, their valid combinations, and versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENCES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

# Alternative names used in licence notices, keyed by SPDX identifier.
_LICENCE_ALIASES = {
    "MIT": [],
    "ISC": [],
    "0BSD": ["BSD Zero Clause"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "Apache-2.0": ["Apache License 2.0"],
    "GPL-2.0": ["GNU General Public License 2", "GNU GPL 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License 3", "GNU GPL 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "Unlicense": [],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}

# Notice templates with a placeholder for the licence name.
_NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "This software is licensed under {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)


def iter_known_licences() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) pairs for all standard licence texts and generated notices."""
    aliases_by_id = dict(_LICENCE_ALIASES)
    for code, (version, scope) in product(_CC_LICENCES, _CC_VERSIONS.items()):
        full_name = f"Creative Commons {' '.join(_CC_ELEMENTS[part] for part in code.split('-'))} {version}"
        aliases_by_id[f"CC-{code}-{version}"] = [full_name, f"{full_name} {scope}"]
    yield from STANDARD_TEXTS.items()
    for spdx_id, aliases in aliases_by_id.items():
        for words in product(("", "the", "a"), (spdx_id, *aliases), ("", "License")):
            yield from (
                (spdx_id, template.format(" ".join(words)))
                for template in _NOTICE_TEMPLATES
            )
