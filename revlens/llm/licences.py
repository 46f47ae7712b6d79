"""Licences and licence notices in texts, by the Dice coefficient of word bigrams with known notices.

Texts and notices are compared as lower-case words without punctuation.  A notice may stand anywhere, also amid
other words of a line: of all stretches of a text the one most similar to it counts.  A stretch can only be similar
if it shares most of the notice's bigrams and is of about its size, so few texts are searched for few notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.hashed_text import mix, slices, word_hashes
from revlens.sources.tables import read_table

def _gnu(name: str, version: str, work: str = "program") -> list[str]:
    """The headers that the GNU licences ask for, with and without later versions, and a sentence that names the licence."""
    terms = f"it under the terms of the GNU {name} as published by the Free Software Foundation"
    rest = (
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    )
    return [
        f"This {work} is free software: you can redistribute it and/or modify {terms}, either version {version} of the License, or (at your option) any later version. {rest}",
        f"This {work} is free software; you can redistribute it and/or modify {terms}; version {version} of the License. {rest}",
        f"This work is licensed under the GNU {name}, version {version}.",
    ]


# Short notices and standard headers that point to a licence, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"
    ],
    "GPL-1.0": _gnu("General Public License", "1"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "library"),
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
}


def full_texts() -> dict[str, list[str]]:
    """The whole text of each licence in the folder ``licence_texts``, by SPDX identifier."""
    folder = resources.files("revlens.llm") / "licence_texts"
    return {f.name.removesuffix(".txt"): [f.read_text("utf-8")] for f in folder.iterdir() if f.name.endswith(".txt")}


def all_notices() -> dict[str, list[str]]:
    """Short notices, headers and whole texts."""
    texts = full_texts()
    return {name: NOTICES.get(name, []) + texts.get(name, []) for name in NOTICES.keys() | texts.keys()}


_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_CELLS = 1 << 20


@dataclass
class Notice:
    """A known notice: its distinct bigrams in order, and how many there are with repeats."""

    licence: str
    grams: np.ndarray
    length: int


@dataclass
class Find:
    """Bigrams ``first`` to before ``last`` of a text, as a notice; ``weight`` grows with similarity and size."""

    licence: str
    dice: float
    weight: float
    first: int
    last: int


def _bigrams(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:])


def _known(notices: dict[str, list[str]]) -> list[Notice]:
    known = []
    for name, forms in sorted(notices.items()):
        for form in forms:
            data = np.frombuffer(form.encode(), np.uint8)
            grams = _bigrams(word_hashes(data, np.array([0, len(data)]), signs=False)[0])
            known.append(Notice(name, np.unique(grams), len(grams)))
    return known


def _closest(held: np.ndarray, before: np.ndarray, low: int, high: int, size: int, span: int, least: float) -> tuple[float, int, int]:
    """(Dice coefficient, first, last) of the stretch between ``low`` and ``high`` that is most similar to a notice of ``size`` bigrams.

    A stretch reaches a coefficient c if 2 - c for each shared bigram and -c for each other one sum to c times
    ``size``; so the stretch with the largest sum is taken, and c raised to what it reaches, until it stays.
    A bigram counts once: ``before`` has its previous place.
    """
    places = np.arange(low, high)
    fresh = before[low:high] < np.maximum(places - span, low)
    best, bound = (0.0, low, low), least
    while True:
        total = np.append(0.0, np.cumsum(np.where(fresh, 2.0 * held[low:high] - bound, 0.0)))
        last = int((total - np.minimum.accumulate(total)).argmax())
        first = last - int(total[: last + 1][::-1].argmin())
        new = before[low + first : low + last] < low + first
        dice = 2 * int((new & held[low + first : low + last]).sum()) / (int(new.sum()) + size)
        if dice <= best[0]:
            return best
        best, bound = (dice, low + first, low + last), max(dice, least)
        fresh = np.where(places < low + first, fresh, before[low:high] < low + first)


def _stretches(grams: np.ndarray, before: np.ndarray, notice: Notice, least: float) -> Iterator[Find]:
    """The stretches of a text that are at least ``least`` similar to the notice; none overlap."""
    size = len(notice.grams)
    held = notice.grams[np.minimum(np.searchsorted(notice.grams, grams), size - 1)] == grams
    span = int(notice.length * (2 - least) / least) + 1
    shared = np.append(0, np.cumsum(held))
    recent = shared[1:] - shared[np.maximum(np.arange(len(grams)) + 1 - span, 0)]
    dense = np.flatnonzero(recent >= size * least / (2 - least) - 1e-9)
    todo = [(0, len(grams))]
    while todo:
        low, high = todo.pop()
        k = np.searchsorted(dense, low)
        if k == len(dense) or dense[k] >= high:
            continue
        at = int(dense[k])
        start = max(low, at - span)
        dice, first, last = _closest(held, before, start, min(high, at + 2 * span), size, span, least)
        if dice >= least:
            yield Find(notice.licence, dice, (dice - least) * (size + len(np.unique(grams[first:last]))), first, last)
            todo += [(last, high), (start, first)]
        else:
            todo.append((at + span, high))


def _rival(a: Find, b: Find) -> bool:
    """Whether both explain the same words: they overlap, and name one licence or share half of the longer."""
    common = min(a.last, b.last) - max(a.first, b.first)
    return common > 0 and (a.licence == b.licence or 2 * common > max(a.last - a.first, b.last - b.first))


def _place(text: bytes, at: np.ndarray, first: int, last: int) -> tuple[int, int]:
    """Start and stop in bytes of words ``first`` to ``last``, with the signs around them where they fill their lines."""
    start, stop = int(at[first]), _WORD.match(text, int(at[last])).end()
    line, end = text.rfind(b"\n", 0, start) + 1, text.find(b"\n", stop)
    end = len(text) if end < 0 else end
    if not first or at[first - 1] < line:
        start = line
    if last + 1 == len(at) or at[last + 1] > end:
        stop = end
    return start, stop


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """``(doc_id, licence, dice, notices)`` per row of ``docs(doc_id, text)``.

    ``notices`` lists what was found as ``licence``, ``dice`` (at least ``least``), ``start`` and ``stop`` in bytes; the best
    of it is repeated beside it, ties by name.  A document without notices, a null or empty text has nulls
    and an empty list.  Every row is judged by its own text; other columns are ignored.  Without ``notices`` the
    texts are searched for all known ones, whole licences among them.
    """
    known = _known(all_notices() if notices is None else notices)
    every, place = np.unique(np.concatenate([n.grams for n in known]), return_inverse=True)
    order = np.argsort(place, kind="stable")
    owner = np.repeat(np.arange(len(known)), [len(n.grams) for n in known])[order]
    begin = np.append(0, np.cumsum(np.bincount(place, minlength=len(every))))
    needed = np.array([len(n.grams) * least / (2 - least) - 1e-9 for n in known])
    kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("stop", pa.int64())]))

    def search(data: np.ndarray, at: np.ndarray, grams: np.ndarray, hits: np.ndarray) -> list[dict]:
        """``hits`` has the distinct bigrams of any notice that the text holds, as places in ``every``."""
        count = begin[hits + 1] - begin[hits]
        owners = owner[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin[hits], count)]
        likely = np.flatnonzero(np.bincount(owners, minlength=len(known)) >= needed)
        if not len(likely):
            return []
        order = np.argsort(grams, kind="stable")
        before = np.full(len(grams), -1)
        same = grams[order[1:]] == grams[order[:-1]]
        before[order[1:][same]] = order[:-1][same]
        finds = [f for k in likely for f in _stretches(grams, before, known[k], least)]
        finds.sort(key=lambda f: (-f.weight, -f.dice, f.licence))
        finds = [f for k, f in enumerate(finds) if not any(_rival(f, better) for better in finds[:k])]
        text = data.tobytes() if finds else b""
        found = [(*_place(text, at, f.first, f.last), f) for f in finds]
        return [{"licence": f.licence, "dice": f.dice, "start": start, "stop": stop} for start, stop, f in sorted(found, key=lambda x: x[:2])]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(_CELLS, bool)
        cells[every & np.uint64(_CELLS - 1)] = True
        for batch in batches:
            found = []
            for _, data, bounds in slices(batch["text"]):
                words, at, before = word_hashes(data, bounds, signs=False)
                grams = _bigrams(words)
                maybe = np.flatnonzero(cells[grams & np.uint64(_CELLS - 1)])
                index = np.minimum(np.searchsorted(every, grams[maybe]), len(every) - 1)
                true = every[index] == grams[maybe]
                maybe, index = maybe[true], index[true]
                low, high = np.searchsorted(maybe, before[:-1]), np.searchsorted(maybe, before[1:] - 1)
                for k, (a, b) in enumerate(zip(before[:-1], before[1:])):
                    hits = np.unique(index[low[k] : high[k]]) if high[k] > low[k] else ()
                    found.append(search(data[bounds[k] : bounds[k + 1]], at[a:b] - bounds[k], grams[a : b - 1], hits) if len(hits) else [])
            first = [min(x, key=lambda n: (-n["dice"], n["licence"]), default=None) for x in found]
            columns = [batch["doc_id"], pa.array([x and x["licence"] for x in first], pa.string()), pa.array([x and x["dice"] for x in first], pa.float64()), pa.array(found, kind)]
            yield pa.record_batch(columns, ["doc_id", "licence", "dice", "notices"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "doc_id long, licence string, dice double, notices array<struct<licence:string,dice:double,start:long,stop:long>>")


def licences_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licence notices."""
    return find_notices(read_table(spark, data_dir, "documents"))
