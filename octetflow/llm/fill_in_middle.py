"""Fill-in-the-middle training texts, put together by a secondary sort.

A text is cut at two places between its units, and its three parts are written in another order, each
behind a marker. No task builds a whole output: texts travel as pieces of bounded size, keyed by document
and by their place in the output. Sorting them within partitions lets each document stream by in output
order, and a second sort, by the place in the text, streams the restored text. Partitions stay as they are
for the second sort, so texts are shuffled once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.llm.storage import table

PREFIX, MIDDLE, SUFFIX = range(3)
MARKERS = {PREFIX: b"<P>", MIDDLE: b"<M>", SUFFIX: b"<S>"}
#: The order of the parts in the output, by form. A plain text is one part without a marker.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Of a hundred texts, so many stay plain, and so many of the others start with their suffix.
PLAIN, SUFFIX_FIRST = 10, 20
#: Text bytes of one piece.
PIECE_BYTES = 1 << 16
#: Text bytes that one partition sorts.
PARTITION_BYTES = 1 << 26
#: Sorts before every piece of its document.
HEAD = -1
DIGESTS = "n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"

_letter = np.zeros(256, dtype=bool)
_letter[65:91] = _letter[97:123] = True


def unit_starts(data: bytes) -> np.ndarray:
    """Which bytes of a UTF-8 text start a unit: a run of ASCII letters, or any other character."""
    raw = np.frombuffer(data, np.uint8)
    letter = _letter[raw]
    starts = (raw & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def unit_offset(starts: np.ndarray, unit: int) -> int:
    """The byte at which a unit starts; the end of the text for the number of its units."""
    for at in range(0, len(starts), PIECE_BYTES):
        found = np.flatnonzero(starts[at : at + PIECE_BYTES])
        if unit < len(found):
            return at + int(found[unit])
        unit -= len(found)
    return len(starts)


def characters(data: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def chosen_cuts(name: str, data: bytes, starts: np.ndarray, seed: int) -> tuple[str, int, int]:
    """The form of a document and the bytes at which its middle starts and ends. They follow from its id alone."""
    units = int(np.count_nonzero(starts))
    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    first, second, plain, turned = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not data or plain % 100 >= 100 - PLAIN or any(marker in data for marker in MARKERS.values()):
        return "plain", 0, 0
    begin, end = sorted((first % (units + 1), second % (units + 1)))
    return "spm" if turned % 100 < SUFFIX_FIRST else "psm", unit_offset(starts, begin), unit_offset(starts, end)


def _slices(starts: np.ndarray, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Cut a stretch of text into pieces of whole units. Only a unit longer than a piece is cut inside."""
    while end - begin > PIECE_BYTES:
        near = np.flatnonzero(starts[begin + 1 : begin + PIECE_BYTES + 1])
        stop = begin + 1 + int(near[-1]) if len(near) else begin + PIECE_BYTES
        yield begin, stop
        begin = stop
    yield begin, end


def output_pieces(row: tuple, part: int, seed: int) -> Iterator[tuple]:
    """The head and the output pieces of one document: ((document, 0, place), value).

    A document is known by a digest of its id and text and by the partition that it came from, so ids may be NULL or repeat.
    Equal rows of one partition share their pieces.
    """
    name, data = "" if row[0] is None else str(row[0]), bytes(row[1] or b"")
    starts = unit_starts(data)
    form, begin, end = chosen_cuts(name, data, starts, seed)
    document = hashlib.blake2b(data, key=hashlib.sha256(repr(row[0]).encode()).digest(), digest_size=16).digest() + part.to_bytes(4)
    plain = form == "plain"
    sizes = (None, None) if plain else (characters(data[:begin]), characters(data[begin:end]))
    yield (document, 0, HEAD), (row[0], int(np.count_nonzero(starts)), form, *sizes)
    parts = {PREFIX: (0, begin), MIDDLE: (begin, end), SUFFIX: (end, len(data))}
    place = 0
    for marker, stretch in [(b"", (0, len(data)))] if plain else [(MARKERS[p], parts[p]) for p in ORDERS[form]]:
        for a, b in _slices(starts, *stretch):
            piece = marker + data[a:b]
            yield (document, 0, place), piece
            place += len(piece)
            marker = b""


def text_parts(form: str, pieces: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Which part of the text each stretch of an output belongs to, read from the markers alone. Pieces may cut a marker."""
    order = iter(ORDERS.get(form, ()))
    part, following, held = PREFIX, next(order, None), b""
    for piece in pieces:
        piece = held + piece
        while following is not None and (at := piece.find(MARKERS[following])) >= 0:
            yield part, piece[:at]
            piece, part, following = piece[at + 3 :], following, next(order, None)
        # The last two bytes may belong to a marker that goes on in the next piece.
        sure = len(piece) if following is None else max(0, len(piece) - 2)
        yield part, piece[:sure]
        held = piece[sure:]
    yield part, held


def _documents(records: Iterable[tuple]) -> Iterator[tuple[bytes, tuple, int, Iterator[bytes]]]:
    """Sorted records as documents: the key, the head, how many equal rows there are, and the pieces, each once."""
    for document, group in groupby(records, key=lambda record: record[0][0]):
        places = (list(same) if key[2] == HEAD else [next(same)] for key, same in groupby(group, key=lambda record: record[0]))
        heads = next(places)
        yield document, heads[0][1], len(heads), (place[0][1] for place in places)


def _in_text_order(records: Iterable[tuple]) -> Iterator[tuple]:
    """Take the digest of every output as it streams by, and key its pieces by their place in the text."""
    for document, head, copies, pieces in _documents(records):
        digest, place = hashlib.sha256(), 0

        def read() -> Iterator[bytes]:
            for piece in pieces:
                digest.update(piece)
                yield piece

        for part, piece in text_parts(head[2], read()):
            if piece:
                yield (document, part, place), piece
                place += len(piece)
        yield (document, 0, HEAD), (*head, digest.hexdigest(), copies)


def _restored(records: Iterable[tuple]) -> Iterator[tuple]:
    for _, (*head, copies), _, pieces in _documents(records):
        digest = hashlib.sha256()
        for piece in pieces:
            digest.update(piece)
        yield from [(*head, digest.hexdigest())] * copies


def _by_document(key: tuple) -> int:
    return int.from_bytes(key[0][:8])


def in_output_order(documents: DataFrame, id_column: str, text_column: str, seed: int) -> RDD:
    """The pieces of all outputs: each document in one partition, and there in the order of its output."""
    rows = documents.select(id_column, F.col(f"`{text_column}`").cast("binary")).rdd
    pieces = rows.mapPartitionsWithIndex(lambda part, of: (piece for row in of for piece in output_pieces(row, part, seed)))
    return pieces.repartitionAndSortWithinPartitions(_partitions(documents, text_column), _by_document)


def _partitions(documents: DataFrame, text_column: str) -> int:
    """Enough partitions to hold ``PARTITION_BYTES`` of text each, and to keep every core busy."""
    size = documents.agg(F.sum(F.octet_length(F.col(f"`{text_column}`")))).first()[0] or 0
    return max(documents.sparkSession.sparkContext.defaultParallelism, math.ceil(size / PARTITION_BYTES))


def training_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """Every document's training text: the id, ``form`` (plain, psm or spm) and ``output``.

    Cuts fall between units, which are runs of ASCII letters and single other characters. A text stays plain if
    it is empty or NULL, if it holds a marker, or if the draw from its id says so. Ids may be NULL or repeat.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def joined(records: Iterable[tuple]) -> Iterator[tuple]:
        for _, head, copies, pieces in _documents(records):
            yield from [(head[0], head[2], b"".join(pieces).decode())] * copies

    outputs = in_output_order(documents, id_column, text_column, seed).mapPartitions(joined)
    return documents.sparkSession.createDataFrame(outputs, f"`{id_column}` {id_type}, form string, output string", verifySchema=False)


def round_trips(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """Digests of every training text and of the text rebuilt from it, to prove that nothing is lost.

    Returns the id, ``n`` (units), ``form``, the characters of prefix and middle (NULL if plain), ``output_sha256`` and
    ``restored_sha256``, one row for each document. Texts are treated as in :func:`training_texts`.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    outputs = in_output_order(documents, id_column, text_column, seed)
    again = outputs.mapPartitions(_in_text_order, preservesPartitioning=True)
    restored = again.repartitionAndSortWithinPartitions(outputs.getNumPartitions(), _by_document).mapPartitions(_restored)
    return documents.sparkSession.createDataFrame(restored, f"`{id_column}` {id_type}, {DIGESTS}", verifySchema=False)


def transform_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training and restored again."""
    return round_trips(table(spark, data_dir, "documents"))
