"""Word hashes of texts that are longer than the pieces they are read in."""

import pyarrow as pa

from moodmill.llm.wordhash import PIECE_BYTES, text_buffer, word_hashes


def hashes_of(texts):
    words, bounds = word_hashes(*text_buffer(pa.array(texts, pa.string())))
    return [words[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]


def test_hashes_do_not_depend_on_the_texts_before():
    unbroken = "abcdefg" * 1000
    texts = [unbroken + str(k % 7) for k in range(400)]
    alone = [hashes_of([text])[0] for text in texts[:7]]
    assert hashes_of(texts) == [alone[k % 7] for k in range(400)]


def test_a_word_longer_than_a_piece_is_one_word():
    long = "abcdefg" * (PIECE_BYTES // 3)
    first, second, other = hashes_of([f"{long} end", f"x {long} end", f"{long}x end"])
    assert len(first) == 2 and first == second[1:]
    assert other[0] != first[0] and other[1] == first[1]
    assert hashes_of(["a" * PIECE_BYTES, "a" * PIECE_BYTES, ""]) == [hashes_of(["a" * PIECE_BYTES])[0]] * 2 + [[]]
