"""Templates for common licences, written in the markup documented in :mod:`tripmart.llm.licenses`."""

from __future__ import annotations

from typing import NamedTuple

# Match kinds: a mention of the licence name, a notice applying it to a work, or the licence text itself.
NAME, NOTICE, TEXT = "name", "notice", "text"


class LicenseTemplate(NamedTuple):
    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


_HOLDER = '<<var;name="holder";words="1-">>'
_COPYRIGHT = _optional('Copyright <<var;name="copyright";words="1-20">>')
_LICENSE = _one_of("license", "licence")
_LICENSED_UNDER = f"""{_one_of("licensed", "licenced", "released", "distributed", "published", "available")} under
    {_optional("the terms of")} {_optional(_one_of("the", "a", "an"))}"""

_MIT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
    sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR
    OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
    THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""{_COPYRIGHT} Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} {_one_of("DISCLAIMS", "DISCLAIM")}
    ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

_BSD_CONDITIONS = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: {_optional("1.")} Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer. {_optional("2.")}
    Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = f"""{_optional("3.")} Neither the {_one_of("name", "names")} of {_HOLDER} nor the names of its
    contributors may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY {_one_of("EXPRESS", "EXPRESSED")} OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
    binary, for any purpose, commercial or non-commercial, and by any means."""

_APACHE = f"""{_LICENSED_UNDER} Apache {_optional("Software")} {_optional(_LICENSE)}, {_optional("Version")} 2.0
    {_optional('(the "License"); you may not use this file except in compliance with the License.')}"""

_MOZILLA = f"""{_optional("This Source Code Form is")} subject to the terms of the Mozilla Public {_LICENSE},
    {_one_of("v.", "version")} 2.0."""

# GNU licences as (label, variant, version), where the variant is the word before "General".
_GNU_LICENSES = (
    ("gpl-2.0", "", "2"),
    ("gpl-3.0", "", "3"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3.0", "Lesser", "3"),
    ("agpl-3.0", "Affero", "3"),
)

# Labels that are also SPDX identifiers, which source files can use to declare their licence.
_SPDX_IDENTIFIERS = (
    "apache-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    "isc",
    "mit",
    "mpl-2.0",
    "unlicense",
)
_SPDX_IDENTIFIERS += tuple(label for label, *_ in _GNU_LICENSES)

# Creative Commons licence variants, accepted spellings of their elements, and versions.
_CC_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_ELEMENTS = {
    "by": _one_of("BY", "Attribution"),
    "nc": _one_of("NC", "NonCommercial", "Non-Commercial"),
    "nd": _one_of("ND", "NoDerivatives", "NoDerivs", "No Derivatives"),
    "sa": _one_of("SA", "ShareAlike", "Share Alike"),
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _gnu_notice(variant: str, version: str) -> str:
    return f"""under {_optional("the terms of")} the GNU {variant} General Public {_LICENSE}
        {_optional("as published by the Free Software Foundation")}, {_optional("either")}
        {_one_of(f"version {version}", f"v{version}")} {_optional("of the License")}
        {_optional("or (at your option) any later version")}"""


def _cc_notice(family: str, elements: str) -> LicenseTemplate:
    elements_markup = "-".join(_CC_ELEMENTS[element] for element in elements.split("-"))
    return LicenseTemplate(
        f"cc-{elements}",
        NOTICE,
        f"{family} {elements_markup} {_one_of(*_CC_VERSIONS, 'license', 'licence')}",
    )


def _spdx_tag(label: str) -> str:
    """Build markup for an SPDX tag listing the licence alone or after up to two others, e.g. ``MIT OR Apache-2.0``."""
    version_suffix = _optional(_one_of("only", "or-later"))
    preceding_license = _optional(
        f"{_one_of(*_SPDX_IDENTIFIERS)} {version_suffix} {_one_of('OR', 'AND')}"
    )
    return f"SPDX-License-Identifier: {preceding_license} {preceding_license} {label} {version_suffix}"


TEMPLATES = (
    LicenseTemplate("mit", NAME, "MIT License"),
    LicenseTemplate("apache", NAME, "Apache License"),
    LicenseTemplate("gpl", NAME, "General Public License"),
    LicenseTemplate("mit", NOTICE, f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    LicenseTemplate("apache-2.0", NOTICE, _APACHE),
    LicenseTemplate("mpl-2.0", NOTICE, _MOZILLA),
    *(
        LicenseTemplate(label, NOTICE, _gnu_notice(variant, version))
        for label, variant, version in _GNU_LICENSES
    ),
    *(
        _cc_notice(family, elements)
        for family in ("CC", "Creative Commons")
        for elements in _CC_VARIANTS
    ),
    *(LicenseTemplate(label, NOTICE, _spdx_tag(label)) for label in _SPDX_IDENTIFIERS),
    LicenseTemplate(
        "cc0-1.0",
        NOTICE,
        f"{_optional('Creative Commons')} CC0 1.0 {_optional('Universal')}",
    ),
    LicenseTemplate(
        "all-rights-reserved", NOTICE, f"{_COPYRIGHT} All rights reserved."
    ),
    LicenseTemplate("mit", TEXT, _MIT),
    LicenseTemplate("isc", TEXT, _ISC),
    LicenseTemplate("bsd-2-clause", TEXT, f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "bsd-3-clause", TEXT, f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ),
    LicenseTemplate("unlicense", TEXT, _UNLICENSE),
)
