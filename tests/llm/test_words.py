import tracemalloc

import numpy as np
import pyarrow as pa

from made_texts import prose
from tabreg.llm.words import hash_words


def test_many_texts_hash_like_each_alone_in_bounded_memory():
    texts = [None, "", " a b", *[prose(i, 2_000) for i in range(400)], "a"]
    column = pa.array(texts)
    tracemalloc.start()
    words = hash_words(column, lower=True)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    alone = [hash_words(pa.array([text], pa.string()), lower=True).hashes for text in texts]
    assert words.counts.tolist() == [len((text or "").split()) for text in texts]
    assert np.array_equal(words.hashes, np.concatenate(alone))
    assert most < 6 * column.nbytes
