"""Find licence texts and notices in documents.

Stretches of words are compared with licence templates by the Dice coefficient
of their word bigrams, after lower-casing and dropping punctuation. Line and
paragraph breaks don't matter. Every stretch that starts with a bigram of the
template, and is no longer than the coefficient allows, is scored if enough
different bigrams of the template follow.

Licences of one family differ in few words, so one place often reaches the
coefficient for several. It counts for the one it shares the most bigrams with.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import licence_texts
from tillroll.llm.words import LETTERS_AND_DIGITS, ngram_hashes, slices, split_words

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""
_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.
You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GPL_2 = _GPL.replace("version 3 of", "version 2 of")
_POST = """You should have received a copy of the GNU General Public License along with this program; if not, write to the Free Software Foundation, Inc., """
_LGPL_3 = _GPL.replace("GNU General", "GNU Lesser General").replace("program", "library")
_AGPL = _GPL.replace("GNU General", "GNU Affero General")
_AGPL_13 = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of facilitating copying of software. This Corresponding Source shall include the Corresponding Source for any work covered by version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting work. The terms of this License will continue to apply to the part which is the covered work, but the work with which it is combined will remain governed by version 3 of the GNU General Public License.
"""


def _affero_terms() -> str:
    """The terms of the AGPL: the GPL's with another section 13."""
    before, rest = licence_texts.GPL_3.split("13. Use with the GNU Affero", 1)
    after = rest[rest.index("14. Revised Versions"):]
    return "".join([before.replace("GNU General", "GNU Affero General"), _AGPL_13,
                    after.replace("GNU General", "GNU Affero General")])


#: How licences are named in one-line notices.
_NAMED = {
    "MIT": ["MIT License"], "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
} | {f"{short}-{version}": [f"GNU {name} Public License, version {version.removesuffix('.0')}",
                            f"GNU {name} Public License v{version}", f"GNU {name} Public License v{version.removesuffix('.0')}"]
     for short, name, version in [("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"),
                                  ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]
     } | {f"CC-{c.replace(' ', '-')}-4.0": [f"CC {c} 4.0"] for c in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")}

#: (licence, text) pairs: full texts, the notices for file headers, and one-line notices.
TEMPLATES = [
    ("MIT", _MIT), ("ISC", _ISC), ("Apache-2.0", _APACHE), ("GPL-3.0", _GPL), ("MPL-2.0", _MPL),
    ("BSD-2-Clause", _BSD_2 + _BSD_END), ("BSD-3-Clause", _BSD_2 + _BSD_3 + _BSD_END),
    ("GPL-2.0", _GPL_2), ("LGPL-3.0", _LGPL_3), ("LGPL-2.1", _LGPL_3.replace("version 3 of", "version 2.1 of")), ("AGPL-3.0", _AGPL),
    *[(name, text[:text.index("You should have")] + _POST.replace("GNU General", f"GNU {kind}General").replace("program", thing) + address)
      for name, text, kind, thing in [("GPL-2.0", _GPL_2, "", "program"),
                                      ("LGPL-2.1", _LGPL_3.replace("version 3 of", "version 2.1 of"), "Lesser ", "library")]
      for address in ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA")],
    ("Apache-2.0", licence_texts.APACHE_2), ("GPL-2.0", licence_texts.GPL_2), ("GPL-3.0", licence_texts.GPL_3),
    ("LGPL-2.1", licence_texts.LGPL_2_1), ("LGPL-3.0", licence_texts.LGPL_3), ("AGPL-3.0", _affero_terms()),
    ("MPL-2.0", licence_texts.MPL_2), ("CC0-1.0", licence_texts.CC0_1),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *[(f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
      for short, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]],
    *[(licence, f"{verb} under {'' if name.startswith('CC ') else 'the '}{name}") for licence, names in _NAMED.items()
      for name in names for verb in ("Licensed", "Released", "Distributed", "Available")],
]


def _bigrams(words: np.ndarray) -> np.ndarray:
    return np.unique(ngram_hashes(words, 2))


def _previous(grams: np.ndarray) -> np.ndarray:
    """Where each bigram occurred last before, or -1."""
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    before = np.full(len(grams), -1)
    before[order[same + 1]] = order[same]
    return before


def _stretches(at: np.ndarray, before: np.ndarray, end: np.ndarray, size: int, reach: int, least: float) -> np.ndarray:
    """Rows of (start, bigrams, shared, coefficient): the best stretches of up
    to ``reach`` bigrams for a template of ``size`` different ones that occur
    at ``at``. ``end`` is where the text of each of these places ends."""
    # Different template bigrams within reach of each start: a place counts for
    # the starts after the same bigram's last occurrence.
    low = np.searchsorted(at, np.maximum(before[at], at - reach), side="right")
    low = np.maximum(low, np.searchsorted(end, end))
    change = np.bincount(low, minlength=len(at) + 1) - np.append(0, np.ones(len(at), np.int64))
    enough = np.cumsum(change)[:-1] >= least / (2 - least) * size - 1e-9
    starts, ends = at[enough], end[enough]
    member = np.zeros(len(before), dtype=bool)
    member[at] = True
    found = [np.empty((0, 4))]
    for part in np.array_split(np.arange(len(starts)), len(starts) * reach // 1_000_000 + 1):
        begin = starts[part][:, None]
        place = begin + np.arange(reach)
        inside = place < ends[part][:, None]
        place = np.minimum(place, len(before) - 1)
        new = (before[place] < begin) & inside
        shared = np.cumsum(new & member[place], axis=1, dtype=np.int32)
        dice = 2 * shared / (np.cumsum(new, axis=1, dtype=np.int32) + size)
        best = dice.argmax(axis=1) if len(part) else np.empty(0, np.int64)
        row = np.arange(len(part))
        rows = np.stack([starts[part], best + 1, shared[row, best], dice[row, best]], axis=1)
        found.append(rows[rows[:, 3] >= least])
    rows = np.concatenate(found)
    # Neighbouring starts see the same copy; the best of them stands for it.
    place = np.stack([np.searchsorted(end, end[np.searchsorted(at, rows[:, 0])]), rows[:, 0] // reach])
    order = np.lexsort((rows[:, 0], -rows[:, 3], *place))
    rows, place = rows[order], place[:, order]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (place[:, 1:] != place[:, :-1]).any(axis=0)
    return rows[first]


def _scan(templates: list[tuple[str, np.ndarray, int]], least: float) -> Callable:
    known = np.unique(np.concatenate([b for _, b, _ in templates]))
    members = [np.isin(known, b) for _, b, _ in templates]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), LETTERS_AND_DIGITS)
                grams = ngram_hashes(words.hashes, 2)
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                hits = np.flatnonzero(known[at] == grams)
                # The last word of a text starts no bigram.
                end = words.first[np.searchsorted(words.first, hits, side="right")] - 1
                hits, end = hits[hits < end], end[hits < end]
                before, found = None, []
                for (name, bigrams, length), member in zip(templates, members):
                    own = member[at[hits]]
                    places, size = hits[own], len(bigrams)
                    need = math.ceil(least / (2 - least) * size - 1e-9)
                    reach = int(length * (2 / least - 1) + 1e-9)
                    if len(places) < need or (places[need - 1:] - places[:len(places) - need + 1]).min() >= reach:
                        continue
                    before = _previous(grams) if before is None else before
                    found += [(-shared, -dice, int(start), int(n), name) for start, n, shared, dice
                              in _stretches(places, before, end[own], size, reach, least).tolist()]
                names = {name: i for i, (name, _, _) in enumerate(templates)}
                owner = np.full(len(grams), -1)
                rows: dict[tuple[int, str], tuple[float, int]] = {}
                for _, dice, start, n, name in sorted(found):
                    span = owner[start:start + n]
                    if 2 * np.count_nonzero((span >= 0) & (span != names[name])) > n:
                        continue
                    span[span < 0] = names[name]
                    text = int(np.searchsorted(words.first, start, side="right") - 1)
                    rows[text, name] = min((dice, start - int(words.first[text])), rows.get((text, name), (0.0, 0)))
                keys = sorted(rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array([t for t, _ in keys], pa.int64())),
                     pa.array([n for _, n in keys], pa.string()), pa.array([-rows[k][0] for k in keys], pa.float64()),
                     pa.array([rows[k][1] for k in keys], pa.int64())], ["id", "licence", "dice", "first_word"])
    return scan


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.9,
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``(id, licence, dice, first_word)``: each licence that a document holds,
    with the best coefficient (at least ``least``) and where that stretch starts.

    Null and empty texts have none; repeated rows are each reported; other
    columns are not read. Each template needs at least two words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    split = [(name, split_words(pa.array([text]), LETTERS_AND_DIGITS).hashes) for name, text in templates]
    known = [(name, _bigrams(words), len(words) - 1) for name, words in split]
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_scan(known, least), f"id {id_type}, licence string, dice double, first_word long"
                            ).withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
