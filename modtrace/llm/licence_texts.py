"""Texts of known licences and licence notices, by SPDX identifier.

``NOTICES`` are the one-line statements that documents carry; ``TEXTS`` are whole
licences and the headers that they ask to be put into files.  ``LONG_TEXTS`` are those
kept as files in ``licences``.  The text of a GNU licence alone does not allow later
versions, so it counts as ``-only``.
"""

from pathlib import Path

NOTICES = {
    "MIT": ["Licensed under the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-2.0-only": ["Licensed under the GNU General Public License, version 2."],
    "GPL-3.0-only": ["Licensed under the GNU General Public License, version 3."],
    "LGPL-3.0-only": ["Licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0-only": ["Licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "ISC": ["Licensed under the ISC License."],
    "Unlicense": ["Licensed under the Unlicense."],
    "CC0-1.0": ["Licensed under CC0 1.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "LicenseRef-all-rights-reserved": ["All rights reserved."],
}

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written
permission.
"""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the "Software"), to deal in the Software
without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies.

"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the
License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and
limitations under the License."""

TEXTS = {
    "MIT": ["MIT License\n" + _MIT_GRANT, "The MIT License (MIT)\n" + _MIT_GRANT, _MIT_GRANT],
    "ISC": ["ISC License\n" + _ISC_GRANT + _AS_IS, _ISC_GRANT + _AS_IS],
    "BSD-2-Clause": ["BSD 2-Clause License\n" + _BSD_TERMS + _BSD_WARRANTY,
                     _BSD_TERMS + _BSD_WARRANTY],
    "BSD-3-Clause": ["BSD 3-Clause License\n" + _BSD_TERMS + _BSD_NAMES + _BSD_WARRANTY,
                     _BSD_TERMS + _BSD_NAMES + _BSD_WARRANTY],
    "Apache-2.0": [_APACHE_HEADER],
}

#: GNU licences by the start of their identifier: the name's middle word and the version.
_GNU = {"GPL-1.0": ("", "1"), "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library ", "2"),
        "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
for _id, (_kind, _version) in _GNU.items():
    _name = f"GNU {_kind}General Public License"
    _header = f"{_name} as published by the Free Software Foundation, "
    NOTICES.setdefault(f"{_id}-only", [f"Licensed under the {_name}, version {_version}."])
    NOTICES[f"{_id}-or-later"] = [f"Licensed under the {_name}, version {_version} or {later}."
                                  for later in ("later", "any later version")]
    TEXTS[f"{_id}-only"] = [f"{_header}version {_version} of the License"]
    TEXTS[f"{_id}-or-later"] = [
        f"{_header}{either}version {_version}{of}, or {option}any later version"
        for either, of, option in (("either ", " of the License", "(at your option) "), ("either ", "", "(at your option) "),
                                   ("", " of the License", "(at your option) "), ("", " of the License", ""))]


def _forms(text: str) -> list[str]:
    """A licence with and without its title and its guide for authors, and that guide.

    The guide quotes a notice that allows later versions, which is no grant there.
    """
    terms, end, guide = text.partition("END OF TERMS AND CONDITIONS")
    if not end:
        return [text]
    quoted, later, _ = guide.partition("any later version")
    return [text, terms[max(0, terms.find("Preamble")):], *([quoted + later] if later else [])]


LONG_TEXTS = {file.stem: _forms(file.read_text("utf-8"))
              for file in sorted((Path(__file__).parent / "licences").glob("*.txt"))}

for _id in {**NOTICES, **TEXTS, **LONG_TEXTS}:
    if not _id.startswith("LicenseRef-"):
        NOTICES.setdefault(_id, []).append(f"SPDX-License-Identifier: {_id}")
