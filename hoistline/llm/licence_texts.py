"""Known licence texts and notices, by SPDX identifier. Several entries may
share an identifier: texts circulate under several titles, with or without
their appendix, and with older addresses. Long texts are in ``licence_files``."""

import re
from itertools import product
from pathlib import Path

_FILES = Path(__file__).with_name("licence_files")

_MIT = """MIT License

Copyright (c) <year> <holder>

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""

_ISC = """ISC License

Copyright (c) <year> <holder>

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_START = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
_BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.
""", """Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
""", """Neither the name of {holder} nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
""")
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE {givers} AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE {giver} OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License",
                     'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License", "The BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License",
                     'BSD 3-Clause "New" or "Revised" License', "New BSD License", "BSD License", "The BSD License"),
}
_ADDRESS = r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301,?\s+USA"
_END = "END OF TERMS AND CONDITIONS"


def _titled(licence: str, text: str) -> list[tuple[str, str]]:
    """The text under each usual title and without one."""
    return [(licence, f"{title}\n\n{text}") for title in (*_TITLES[licence], "")]


def _bsd(licence: str, clauses: int) -> list[tuple[str, str]]:
    """Clauses are numbered or have bullets; the holder is named in general."""
    holders = ("the copyright holder", "the University", "the <organization>") if clauses > 2 else ("",)
    givers = (("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("REGENTS", "REGENTS"))
    found = []
    for numbered, holder, (many, one) in product((True, False), holders, givers):
        lines = [f"{f'{n}.' if numbered else '*'} {x}" for n, x in enumerate(_BSD_CLAUSES[:clauses], start=1)]
        text = "\n".join([_BSD_START, *lines, _BSD_END]).format(holder=holder, givers=many, giver=one)
        found += _titled(licence, text)
    return found


def _from_file(licence: str) -> list[tuple[str, str]]:
    """A long text as published and in its other usual forms."""
    texts = [(_FILES / f"{licence}.txt").read_text(encoding="utf-8")]

    def also(pattern: str, new: str, count: int = 0) -> None:
        texts.extend([re.sub(pattern, new, t, count=count) for t in texts if re.search(pattern, t)])

    # The address after the copyright line, then the one in the appendix.
    also(rf"(?<=\n )\s*{_ADDRESS}\n(?=\s*Everyone)", "\n", 1)
    texts += [re.sub(_ADDRESS, x, t) for t in texts if re.search(_ADDRESS, t) for x in (
        "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA")]
    also(rf"write to the Free Software\s+Foundation, Inc.,\s+{_ADDRESS}", "see <https://www.gnu.org/licenses/>")
    also("Ty Coon", "Moe Ghoul")
    if licence == "GPL-2.0-only":
        also("GNU Lesser General", "GNU Library General")
    also("licenses/why-not-lgpl", "philosophy/why-not-lgpl")
    texts += [t[:t.index(_END)] + end for t in texts if _END in t for end in ("", _END)]
    return [(licence, t) for t in dict.fromkeys(texts)]


KNOWN_LICENCES = [
    ("MIT", _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    *_titled("MIT", _MIT.partition("\n")[2]),
    *_titled("ISC", _ISC.partition("\n")[2]),
    *_bsd("BSD-2-Clause", 2),
    *_bsd("BSD-3-Clause", 3),
    *[known for path in sorted(_FILES.glob("*.txt")) for known in _from_file(path.stem)],
]
