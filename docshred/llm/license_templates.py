"""Templates for common license texts and notices, labeled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    family: str
    """``permissive``, ``copyleft``, ``restricted`` or ``proprietary``."""
    text: str
    required: tuple[str, ...] = ()
    """Phrases that distinguish this license from similar ones and must match verbatim."""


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
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

_COMMONS_TERMS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _build_notice_template(license_id: str, family: str, name: str) -> Template:
    """Build a template for a notice that names a license. The leading verb varies, so it is omitted."""
    return Template(
        license_id,
        family,
        f"under {name}",
        (name.removeprefix("the ").removeprefix("a "),),
    )


def _build_gnu_templates(
    license_id: str, name: str, version: str
) -> tuple[Template, ...]:
    header = _GNU_HEADER.format(name=name, version=version)
    return (
        Template(license_id, "copyleft", header, (name, f"version {version} of")),
        _build_notice_template(
            license_id, "copyleft", f"the {name}, version {version}"
        ),
        _build_notice_template(license_id, "copyleft", f"the {name} v{version}"),
    )


def _build_creative_commons_templates(
    code: str, name: str, family: str
) -> tuple[Template, ...]:
    return (
        _build_notice_template(f"CC-{code}-4.0", family, f"CC {code} 4.0"),
        _build_notice_template(f"CC-{code}-3.0", family, f"CC {code} 3.0"),
        _build_notice_template(
            f"CC-{code}-4.0", family, f"a Creative Commons {name} 4.0"
        ),
    )


_TEXT_TEMPLATES = (
    Template("MIT", "permissive", _MIT, ("permission is hereby granted",)),
    Template("ISC", "permissive", _ISC, ("with or without fee",)),
    Template("BSD-2-Clause", "permissive", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "BSD-3-Clause",
        "permissive",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        ("endorse",),
    ),
    Template("Apache-2.0", "permissive", _APACHE, ("Apache License, Version 2.0",)),
    Template("MPL-2.0", "copyleft", _MOZILLA, ("Mozilla Public License, v. 2.0",)),
    Template("Unlicense", "permissive", _UNLICENSE, ("free and unencumbered",)),
    _build_notice_template("MIT", "permissive", "the MIT License"),
    _build_notice_template("ISC", "permissive", "the ISC License"),
    _build_notice_template("BSD-2-Clause", "permissive", "the BSD 2-Clause License"),
    _build_notice_template("BSD-3-Clause", "permissive", "the BSD 3-Clause License"),
    _build_notice_template(
        "Apache-2.0", "permissive", "the Apache License, Version 2.0"
    ),
    _build_notice_template("Apache-2.0", "permissive", "the Apache License 2.0"),
    _build_notice_template("MPL-2.0", "copyleft", "the Mozilla Public License 2.0"),
    _build_notice_template("CC0-1.0", "permissive", "CC0 1.0"),
    *(template for spec in _GNU_LICENSES for template in _build_gnu_templates(*spec)),
    *(
        template
        for spec in _COMMONS_TERMS
        for template in _build_creative_commons_templates(*spec)
    ),
)

_SPDX_TEMPLATES = tuple(
    Template(
        license_id,
        family,
        f"SPDX-License-Identifier: {license_id}",
        (f"Identifier: {license_id}",),
    )
    for license_id, family in dict.fromkeys(
        template[:2] for template in _TEXT_TEMPLATES
    )
)

ALL_RIGHTS_RESERVED = Template(
    "LicenseRef-All-Rights-Reserved",
    "proprietary",
    "All rights reserved",
    ("All rights reserved",),
)

TEMPLATES = (*_TEXT_TEMPLATES, *_SPDX_TEMPLATES, ALL_RIGHTS_RESERVED)
