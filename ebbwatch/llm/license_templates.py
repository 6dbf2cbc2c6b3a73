"""Notice templates for detecting common public licenses."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
LICENSE_TERMS = ("public-domain", "permissive", "copyleft", "restricted", "reserved")


class LicenseTemplate(NamedTuple):
    """A license notice. Templates in a `family` are similar, so only the best match is reported."""

    license: str
    family: str
    terms: str
    text: str


# Excerpts from the licenses and from their standard notices.
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
"""
_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission
"""
_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License
"""
_MPL_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

TEMPLATES = (
    LicenseTemplate("MIT", "MIT", "permissive", "the MIT License"),
    LicenseTemplate("MIT", "MIT", "permissive", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("MIT", "MIT", "permissive", _MIT_GRANT),
    LicenseTemplate("ISC", "ISC", "permissive", _ISC_GRANT),
    LicenseTemplate(
        "Apache-2.0", "Apache", "permissive", "Apache License, Version 2.0"
    ),
    LicenseTemplate("Apache-2.0", "Apache", "permissive", "Apache License 2.0"),
    LicenseTemplate(
        "Apache-2.0", "Apache", "permissive", "License-Identifier: Apache-2.0"
    ),
    LicenseTemplate("BSD-2-Clause", "BSD", "permissive", "BSD 2-Clause"),
    LicenseTemplate("BSD-2-Clause", "BSD", "permissive", _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", "BSD", "permissive", "BSD 3-Clause"),
    LicenseTemplate(
        "BSD-3-Clause", "BSD", "permissive", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE
    ),
    LicenseTemplate("MPL-2.0", "MPL", "copyleft", "Mozilla Public License Version 2"),
    LicenseTemplate("MPL-2.0", "MPL", "copyleft", _MPL_NOTICE),
    LicenseTemplate("Unlicense", "Unlicense", "public-domain", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "CC0", "public-domain", "CC0 1.0"),
    LicenseTemplate(
        "All-Rights-Reserved", "Reserved", "reserved", "All rights reserved"
    ),
    *(
        LicenseTemplate(
            license, "GNU", "copyleft", text.format(name=name, version=version)
        )
        for license, name, version in _GNU_LICENSES
        for text in ("{name}, version {version}", _GNU_NOTICE)
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", "CC", terms, f"{text} {version}")
        for code, name, terms in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for text in (f"CC {code}", f"Creative Commons {name}")
    ),
)
