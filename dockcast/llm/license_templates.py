"""Default templates for licence detection: common notices and short licence texts."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """An SPDX licence identifier and one reference text that declares that licence."""

    license: str
    text: str


# Licence names commonly used in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

# The standard texts and file headers of these licences, without their copyright lines.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, f"{prefix} {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES
    ),
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE),
    LicenseTemplate("MPL-2.0", _MPL),
    LicenseTemplate("GPL-2.0", _GNU.format(name="General", version="2")),
    LicenseTemplate("GPL-3.0", _GNU.format(name="General", version="3")),
    LicenseTemplate("LGPL-2.1", _GNU.format(name="Lesser General", version="2.1")),
    LicenseTemplate("LGPL-3.0", _GNU.format(name="Lesser General", version="3")),
    LicenseTemplate("AGPL-3.0", _GNU.format(name="Affero General", version="3")),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
