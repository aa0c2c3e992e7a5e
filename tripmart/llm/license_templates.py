"""Text templates for detecting common licenses: notices, standard headers, titles and short license texts."""

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)
_GNU_WARRANTY = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You "
    "should have received a copy of the {name} along with this program."
)
_GNU_TITLE = "{name} Version {version}, {date}"
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_APACHE_WARRANTY = (
    "Unless required by applicable law or agreed to in writing, software distributed under the License is "
    'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See '
    "the License for the specific language governing permissions and limitations under the License."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software."
)
_MIT_WARRANTY = (
    'The software is provided "as is", without warranty of any kind, express or implied, including but not limited '
    "to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall "
    "the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of "
    "contract, tort or otherwise, arising from, out of or in connection with the software or the use or other "
    "dealings in the software."
)
_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_WARRANTY = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any "
    "direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, "
    "procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however "
    "caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)
_GNU_DOCUMENTATION_HEADER = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the {name}, Version "
    "{version} or any later version published by the Free Software Foundation"
)
_ZLIB_GRANT = (
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
    "to alter it and redistribute it freely, subject to the following restrictions"
)

# Creative Commons license names by code, and the name of each version's jurisdiction-neutral variant.
_CREATIVE_COMMONS_TYPES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def _notice_templates(*names: str) -> tuple[str, ...]:
    return tuple(
        f"{verb} under {name}"
        for name in names
        for verb in ("Licensed", "Released", "Distributed")
    )


def _warranty_variants(grant: str, warranty: str) -> tuple[str, str]:
    return grant, f"{grant} {warranty}"


def _gnu_templates(name: str, version: str, date: str) -> tuple[str, ...]:
    templates = (
        *_notice_templates("the {name}, version {version}"),
        *_warranty_variants(_GNU_HEADER, _GNU_WARRANTY),
        _GNU_TITLE,
    )
    return tuple(
        template.format(name=name, version=version, date=date) for template in templates
    )


def _gnu_documentation_templates(version: str, date: str) -> tuple[str, ...]:
    templates = (
        *_notice_templates("the {name}, version {version}"),
        _GNU_DOCUMENTATION_HEADER,
        _GNU_TITLE,
    )
    return tuple(
        template.format(
            name="GNU Free Documentation License", version=version, date=date
        )
        for template in templates
    )


def _creative_commons_templates(code: str, version: str) -> tuple[str, ...]:
    name = (
        _CREATIVE_COMMONS_TYPES[code]
        if version == "4.0"
        else _CREATIVE_COMMONS_TYPES[code].replace("NoDerivatives", "NoDerivs")
    )
    return _notice_templates(
        f"CC {code} {version}",
        f"a Creative Commons {name} {version} {_CREATIVE_COMMONS_VERSIONS[version]} License",
    )


def _eclipse_templates(version: str) -> tuple[str, ...]:
    return (
        *_notice_templates(f"the Eclipse Public License, Version {version}"),
        f"Eclipse Public License - v {version}",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        f"License {version}",
    )


_BASE_TEMPLATES = {
    "AGPL-3.0": _gnu_templates(
        "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": (
        *_notice_templates("the Apache License, Version 2.0"),
        *_warranty_variants(_APACHE_HEADER, _APACHE_WARRANTY),
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "Artistic-1.0": (
        *_notice_templates("the Artistic License 1.0"),
        'The "Artistic License"',
    ),
    "Artistic-2.0": (
        *_notice_templates("the Artistic License 2.0"),
        "The Artistic License 2.0",
    ),
    "BSD-2-Clause": (
        *_notice_templates("the BSD 2-Clause License"),
        *_warranty_variants(_BSD_TWO_CLAUSES, _BSD_WARRANTY),
    ),
    "BSD-3-Clause": (
        *_notice_templates("the BSD 3-Clause License"),
        *_warranty_variants(f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}", _BSD_WARRANTY),
    ),
    "BSL-1.0": (
        *_notice_templates("the Boost Software License, Version 1.0"),
        "Boost Software License - Version 1.0 - August 17th, 2003",
    ),
    **{
        f"CC-{code}-{version}": _creative_commons_templates(code, version)
        for code in _CREATIVE_COMMONS_TYPES
        for version in _CREATIVE_COMMONS_VERSIONS
    },
    "CC0-1.0": (
        *_notice_templates(
            "the Creative Commons CC0 1.0 Universal Public Domain Dedication"
        ),
        "CC0 1.0 Universal",
    ),
    "EPL-1.0": _eclipse_templates("1.0"),
    "EPL-2.0": _eclipse_templates("2.0"),
    "GFDL-1.2": _gnu_documentation_templates("1.2", "November 2002"),
    "GFDL-1.3": _gnu_documentation_templates("1.3", "3 November 2008"),
    "GPL-1.0": _gnu_templates("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": _gnu_templates("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3", "29 June 2007"),
    "ISC": (
        *_notice_templates("the ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": _gnu_templates("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu_templates(
        "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _gnu_templates(
        "GNU Lesser General Public License", "3", "29 June 2007"
    ),
    "MIT": (
        *_notice_templates("the MIT License"),
        *_warranty_variants(_MIT_GRANT, _MIT_WARRANTY),
    ),
    "MPL-1.1": (
        *_notice_templates("the Mozilla Public License, Version 1.1"),
        "Mozilla Public License Version 1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License.",
    ),
    "MPL-2.0": (
        *_notice_templates("the Mozilla Public License, Version 2.0"),
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "Zlib": (*_notice_templates("the zlib License"), _ZLIB_GRANT),
}

# SPDX has no identifier for works that grant no rights, so use a custom LicenseRef.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

LICENSE_TEMPLATES = {
    spdx_id: (*templates, f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id, templates in _BASE_TEMPLATES.items()
} | {
    ALL_RIGHTS_RESERVED: ("All rights reserved.", "Copyright (c). All rights reserved.")
}

# A lowercased sentence or line that contains one of these keywords may be part of a license notice.
NOTICE_KEYWORDS = (
    "cc0",
    "copyright",
    "creative commons",
    "disclaimer",
    "distribut",
    "free software",
    "licenc",
    "licens",
    "permi",
    "public domain",
    "released under",
    "rights",
    "warrant",
)
