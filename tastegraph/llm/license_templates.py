"""Templates for licence detection: identifying phrases and the standard notices published by licence stewards."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a licence, with the minimum fraction of its words that a document must match.

    ``keys`` are the passages that distinguish it from the notices of related licences. They must appear verbatim.
    """

    label: str
    text: str
    min_coverage: float = 1.0
    keys: tuple[str, ...] = ()


NOTICE_COVERAGE = 0.7

# The ``license_scan`` query reports every occurrence of these phrases.
BASE_PHRASES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Label, title, version and work type (as worded in the notice) for each GNU licence.
GNU_LICENSES = (
    ("gpl-2", "GNU General Public License", "2", "program"),
    ("gpl-3", "GNU General Public License", "3", "program"),
    ("lgpl-2", "GNU Library General Public License", "2", "library"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1", "library"),
    ("lgpl-3", "GNU Lesser General Public License", "3", "program"),
    ("agpl-3", "GNU Affero General Public License", "3", "program"),
)

# Common SPDX licence identifiers mapped to their labels. Suffixes such as "-only" and "-or-later" may follow.
SPDX_IDS = {
    "0BSD": "0bsd",
    "AGPL-3.0": "agpl-3",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd-2-clause",
    "BSD-3-Clause": "bsd-3-clause",
    "BSL-1.0": "bsl-1",
    "CC0-1.0": "cc0",
    "EPL-1.0": "epl-1",
    "EPL-2.0": "epl-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL-2.0": "lgpl-2",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "MIT": "mit",
    "MPL-1.1": "mpl-1.1",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}

NAME_TEMPLATES = (
    *(
        Template(label, f"SPDX-License-Identifier: {name}")
        for name, label in SPDX_IDS.items()
    ),
    *(
        Template(label, f"{title}, version {version}")
        for label, title, version, _ in GNU_LICENSES
    ),
    *(
        Template(label, f"{title} v{version}")
        for label, title, version, _ in GNU_LICENSES
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("mpl-2", "Mozilla Public License, version 2"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("all-rights-reserved", "All rights reserved"),
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_GNU = """
This {} is free software: you can redistribute it and/or modify it under the terms of the {} as published by
the Free Software Foundation, either version {} of the License, or (at your option) any later version.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""

NOTICE_TEMPLATES = (
    Template("mit", _MIT, NOTICE_COVERAGE),
    Template("apache-2", _APACHE, NOTICE_COVERAGE),
    Template("bsd-2-clause", _BSD, NOTICE_COVERAGE),
    Template("bsd-3-clause", _BSD + _BSD_THIRD_CLAUSE, NOTICE_COVERAGE),
    *(
        Template(
            label,
            _GNU.format(work_type, title, version),
            NOTICE_COVERAGE,
            (title, f"version {version}"),
        )
        for label, title, version, work_type in GNU_LICENSES
    ),
    Template("isc", _ISC, NOTICE_COVERAGE),
    Template("mpl-2", _MPL, NOTICE_COVERAGE),
)

TEMPLATES = BASE_PHRASES + NAME_TEMPLATES + NOTICE_TEMPLATES
