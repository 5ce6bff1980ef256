"""Text templates for common licences and licence notices."""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text variant of a licence. ``license`` is the SPDX identifier, where one exists.

    Notices for different licences or licence versions are often nearly identical, so ``name`` holds one or more
    distinguishing phrases from the text that a match must contain in full.
    """

    license: str
    category: str
    text: str
    name: str = ""


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)
# Pseudo-licence that applies when no licence is granted.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# Maps each licence identifier to its category, followed by the aliases used in notices.
_LICENSE_NAMES = {
    "CC0-1.0": (
        "public_domain",
        "CC0 1.0",
        "the CC0 1.0 Universal Public Domain Dedication",
    ),
    "Unlicense": ("public_domain", "the Unlicense"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "ISC": ("permissive", "the ISC License"),
    "MIT": ("permissive", "the MIT License"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GPL-1.0": ("copyleft",),
    "GPL-2.0": (
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU General Public License v2",
    ),
    "GPL-3.0": (
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU General Public License v3",
    ),
    "LGPL-2.0": ("copyleft", "the GNU Library General Public License, version 2"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "CC-BY-ND-4.0": (
        "no_derivatives",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "non_commercial",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "non_commercial",
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    ALL_RIGHTS_RESERVED: ("proprietary",),
}
_NOTICE_OPENINGS = (
    "Licensed",
    "Released",
    "Distributed",
    "Available",
    "This work is licensed",
)

# Maps each licence with a full text in ``license_texts`` to the distinguishing phrase from its title.
_LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "CC0-1.0": "CC0 1.0",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "Unlicense": "free and unencumbered",
}

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)
_BSD_NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)
_GNU_VERSIONS = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
    "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
    "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_CONDITIONS = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    'of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN "
    "NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER "
    "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE "
    "USE OR OTHER DEALINGS IN THE SOFTWARE."
)

# Texts of short licences, plus titles, grants and standard headers of longer ones, as (identifier, text[, name]).
_LICENSE_TEXTS = (
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License, Version 2.0",
    ),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-2-Clause", f"{_BSD_GRANT} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_NO_ENDORSEMENT}"),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_NO_ENDORSEMENT),
    ("ISC", _ISC_GRANT),
    ("ISC", f"{_ISC_GRANT} {_ISC_DISCLAIMER}"),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_CONDITIONS}"),
    (
        "AGPL-3.0",
        "GNU Affero General Public License, Version 3, 19 November 2007",
        "GNU Affero, 19 November 2007",
    ),
    *(
        (
            identifier,
            _GNU_HEADER.format(family, version),
            f"GNU {family} Public License, version {version}",
        )
        for identifier, (family, version) in _GNU_VERSIONS.items()
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        "Mozilla Public License, v. 2.0",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)


def load_license_text(identifier: str) -> str:
    """Load the full text of a licence bundled in ``license_texts``."""
    return (
        files(__package__)
        .joinpath("license_texts", f"{identifier}.txt")
        .read_text(encoding="utf-8")
    )


TEMPLATES = (
    *(
        LicenseTemplate(
            identifier, category, f"{prefix} under {name}.", f"under {name}"
        )
        for identifier, (category, *names) in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_OPENINGS
    ),
    *(
        LicenseTemplate(
            identifier, category, tag := f"SPDX-License-Identifier: {identifier}", tag
        )
        for identifier, (category, *_) in _LICENSE_NAMES.items()
        if identifier != ALL_RIGHTS_RESERVED
    ),
    *(
        LicenseTemplate(identifier, _LICENSE_NAMES[identifier][0], *template_args)
        for identifier, *template_args in _LICENSE_TEXTS
    ),
    *(
        LicenseTemplate(
            identifier,
            _LICENSE_NAMES[identifier][0],
            load_license_text(identifier),
            title,
        )
        for identifier, title in _LICENSE_TITLES.items()
    ),
)
