"""Notices of well-known licenses, as ``(license, notice, phrases)``.

A license is named only where all of the notice's ``phrases`` stand in the text word for word: they tell
it from its other versions and variants. Short notices are built from the names and versions below. Of
the long licenses the title and the notice for source files are known, of the short ones the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

Notice = tuple[str, str, tuple[str, ...]]

#: Family, name and versions of licenses that are told apart by version.
VERSIONED = (
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("Apache", "Apache License", ("1.1", "2.0")),
    ("Artistic", "Artistic License", ("1.0", "2.0")),
    ("BSL", "Boost Software License", ("1.0",)),
    ("CDDL", "Common Development and Distribution License", ("1.0", "1.1")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("EUPL", "European Union Public Licence", ("1.1", "1.2")),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("GPL", "GNU GPL", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU LGPL", ("2.1", "3")),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
)
#: Licenses with one version.
NAMED = (
    ("0BSD", "Zero-Clause BSD License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"), ("MIT", "MIT License"), ("Unlicense", "Unlicense"), ("WTFPL", "Do What The Fuck You Want To Public License"),
    ("Zlib", "zlib License"), ("CC0-1.0", "Creative Commons Zero v1.0 Universal"), ("CC0-1.0", "CC0 1.0 Universal"),
)
#: The elements of Creative Commons licenses and their versions.
COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
#: Texts of short licenses, and titles and notices of long ones.
TEXTS = (
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0", ("apache", "license 2.0")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", ("apache license version 2.0",)),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007", ("affero general public license version 3",)),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991", ("gnu general public license version 2",)),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007", ("gnu general public license version 3",)),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999", ("lesser general public license version 2.1",)),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007", ("lesser general public license version 3",)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2.0",)),
    ("MIT", _MIT, ()),
    ("MIT", _MIT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
                   "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The "
                   "above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", ()),
    ("BSD-2-Clause", _BSD, ()),
    ("BSD-3-Clause", _BSD + _BSD_NAMES, ("endorse or promote",)),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies.", ("provided that the above",)),
    ("0BSD", _ISC + ". The software is provided \"as is\" and the author disclaims all warranties", ("hereby granted the software is provided",)),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                "documentation covered by this license", ("person or organization",)),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions", ("commercial applications",)),
    ("Unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered software",)),
)


def _short(license_id: str, name: str, version: str | None = None) -> Iterator[Notice]:
    """Notices that name a license, with its version in the usual ways of writing."""
    for form in ("{} version {}", "{} v{}", "{} v. {}", "{} {}") if version else ("{}",):
        named = form.format(name, version)
        yield license_id, f"Licensed under the {named}", (named,)


def _identified(license_id: str) -> Iterator[Notice]:
    yield license_id, f"Licensed under {license_id}", (license_id,)
    yield license_id, f"SPDX-License-Identifier: {license_id}", (f"Identifier {license_id}",)


def known_notices() -> tuple[Notice, ...]:
    """All notices, those of the GNU licenses also with the choice of a later version."""
    notices, ids = list(TEXTS), {license_id for license_id, _ in NAMED}
    for license_id, name in NAMED:
        notices += _short(license_id, name)
    for family, name, versions in VERSIONED:
        for version in versions:
            license_id = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            notices += _short(license_id, name, version)
            ids.add(license_id)
            if family not in {"AGPL", "GPL", "LGPL"}:
                continue
            later = f"{license_id}-or-later"
            ids |= {later, f"{license_id}-only"}
            notices += [(later, f"{text} or later", (*phrases, "or later")) for _, text, phrases in _short(license_id, name, version)]
            notices += [(i, f"under the {family}v{version}{end}", (f"{family}v{version}{end}",)) for i, end in ((license_id, ""), (later, " or later"))]
            terms = f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
            notices.append((license_id, f"{terms}, version {version} of the License", (name, f"version {version} of")))
            notices.append((later, f"{terms}, either version {version} of the License, or (at your option) any later version",
                            (name, f"version {version} of", "any later version")))
    for elements, name in COMMONS:
        for version in COMMONS_VERSIONS:
            license_id = f"CC-{elements}-{version}"
            notices += _short(license_id, f"Creative Commons {name} {version}")
            ids.add(license_id)
    return tuple(dict.fromkeys([*notices, *(n for license_id in sorted(ids) for n in _identified(license_id))]))
