"""Texts of common licences and of the notices that refer to them, by SPDX identifier."""

from __future__ import annotations

_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""
_BSD_ENDORSEMENT = """ Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

#: Name and version of each GNU licence. Their notices differ in little else.
_GNU = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_NOTICES = [
    "This work is licensed under the {name}, version {version}.",
    """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.""",
    """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, version {version}.""",
    """This program is free software: you can redistribute it and/or modify it under the terms of the
{name} version {version} as published by the Free Software Foundation.""",
]

#: The Creative Commons licences, and the word that follows each version in its full name.
_CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
_CC_NOTICES = [
    "Licensed under CC {code} {version}.",
    "Creative Commons {name} {version} {scope} License",
    "This work is licensed under a Creative Commons {name} {version} {scope} License.",
]


def _gnu() -> list[tuple[str, str]]:
    return [(spdx, notice.format(name=name, version=version))
            for spdx, (name, version) in _GNU.items() for notice in _GNU_NOTICES]


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for version, scope in _CC_VERSIONS.items():
        for code, name in _CC.items():
            if version != "4.0":
                name = name.replace("NoDerivatives", "NoDerivs")
            found += [(f"CC-{code}-{version}", notice.format(
                code=code, name=name, version=version, scope=scope)) for notice in _CC_NOTICES]
    return found


#: Stands for texts whose rights are reserved. Many licences follow a copyright line that says so.
RESERVED = "Proprietary"

TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT_GRANT + """, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.""" + _WARRANTY),
    ("MIT-0", _MIT_GRANT + "." + _WARRANTY),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", _BSD_CONDITIONS + " 3." + _BSD_ENDORSEMENT),
    ("BSD-4-Clause", _BSD_CONDITIONS + _BSD_ADVERTISING + " 4." + _BSD_ENDORSEMENT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""),
    *_gnu(),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""),
    *_creative_commons(),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or
neighboring rights to this work."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will
the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software.
3. This notice may not be removed or altered from any source distribution."""),
    (RESERVED, "All rights reserved."),
]
