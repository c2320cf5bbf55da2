"""What new words cost the byte-level encoder, and ids the decoder."""

import base64
import os
import time

import pyarrow as pa

from inboxsweep.llm import byte_bpe
from inboxsweep.llm.byte_bpe import BytePairs


class Asked(dict):
    """A vocabulary that keeps the long byte strings it is asked for."""

    def get(self, token, default=None):
        if len(token) > 4:
            self.long.append(len(token))
        return super().get(token, default)


def test_only_lengths_of_tokens_with_the_same_ending_are_tried():
    ranks = {bytes([k]): k for k in range(256)} | {b"ab" * 2**k: 256 + k for k in range(5)}
    pairs = BytePairs(ranks)
    pairs.whole = Asked(pairs.whole)
    pairs.whole.long = []
    word = "xyzw" * 8 + "abab"
    assert pairs.encode(word) == [*b"xyzw" * 8, 257]
    assert pairs.whole.long == [32, 16, 8]


def test_ids_are_read_in_far_less_time_than_an_object_each_takes():
    def seconds(read):
        spent = []
        for _ in range(3):
            start = time.process_time()
            read()
            spent.append(time.process_time() - start)
        return min(spent)

    ids = pa.array(range(300_000), pa.int32())
    assert byte_bpe._numbers(ids) == ids.to_pylist()
    assert seconds(lambda: byte_bpe._numbers(ids)) * 3 < seconds(ids.to_pylist)


def test_decoding_gives_the_bytes_of_each_row(spark, scratch):
    path = os.path.join(scratch, "bytes.tiktoken")
    with open(path, "wb") as f:
        f.writelines(base64.b64encode(bytes([k])) + b" %d\n" % k for k in range(256))
    rows = spark.createDataFrame([(1, [104, 105]), (2, []), (3, None), (4, [255, 0])], "id long, token_ids array<int>")
    got = {row["id"]: bytes(row["decoded"]) for row in byte_bpe.decode_ids(rows, path).collect()}
    assert got == {1: b"hi", 2: b"", 3: b"", 4: b"\xff\x00"}
