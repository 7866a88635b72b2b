"""Text templates for common licences and their short notices, labelled by SPDX identifier.

Long licences are recognised by their standard header. To match their full texts as well, load a directory of licence
files with ``read_templates`` and pass the result to ``scan_licenses``.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

TEMPLATE_BYTES = 2**24


class Template(NamedTuple):
    license: str
    text: str


def read_templates(
    spark: SparkSession, path: str, max_bytes: int = TEMPLATE_BYTES
) -> list[Template]:
    """Load one template per UTF-8 file in a directory, sorted by licence name (the file name without ``.txt``).

    Empty files are skipped. Every task holds all templates in memory, so this raises ``ValueError`` before reading
    the files if their total size exceeds ``max_bytes``.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    if total_bytes > max_bytes:
        raise ValueError(
            f"the templates in {path} take {total_bytes} bytes, and at most {max_bytes} are allowed"
        )
    rows = files.select(F.substring_index("path", "/", -1), "content").collect()
    return sorted(
        Template(name.removesuffix(".txt"), content.decode(errors="replace"))
        for name, content in rows
    )


_MIT_TERMS = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
"""
_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_EARLY_MOZILLA_HEADER = """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/
"""
_GNU_DOCUMENTATION_HEADER = """
Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation
License, Version {version} or any later version published by the Free Software Foundation; with no Invariant Sections,
no Front-Cover Texts, and no Back-Cover Texts. A copy of the license is included in the section entitled "GNU Free
Documentation License".
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

# The SPDX identifier, name and version of each GNU licence.
_GNU = [
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
# The abbreviation and full name of each Creative Commons licence.
_CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
# Licence names and prefixes used to generate one-line notices.
_NAMES = [
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *((spdx, f"the {name}, version {version}") for spdx, name, version in _GNU),
    *((f"CC-{abbr}-4.0", f"CC {abbr} 4.0") for abbr, _ in _CREATIVE_COMMONS),
    *(
        (f"CC-{abbr}-4.0", f"a Creative Commons {name} 4.0 International License")
        for abbr, name in _CREATIVE_COMMONS
    ),
]
_NOTICE_PREFIXES = ["Licensed under", "Released under", "This work is licensed under"]

COMMON_LICENSES = (
    Template("MIT", _MIT_TERMS),
    Template("MIT", _MIT_TERMS + _MIT_DISCLAIMER),
    Template("BSD-2-Clause", _BSD_TERMS + _BSD_DISCLAIMER),
    Template("BSD-3-Clause", _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    Template("ISC", _ISC),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("MPL-1.1", _EARLY_MOZILLA_HEADER),
    Template("MPL-2.0", _MOZILLA_HEADER),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        Template(spdx, _GNU_HEADER.format(name=name, version=version))
        for spdx, name, version in _GNU
    ),
    *(
        Template(f"GFDL-{version}", _GNU_DOCUMENTATION_HEADER.format(version=version))
        for version in ("1.2", "1.3")
    ),
    *(
        Template(spdx, f"{prefix} {name}.")
        for spdx, name in _NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *(Template(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(_NAMES)),
)
