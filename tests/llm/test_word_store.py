"""The encoder's store of known words."""

import numpy as np

from martlake.llm.tokens import Encoder, Known, tokenizer_file


def test_marks_around_a_word_do_not_make_it_new():
    coder = Encoder(tokenizer_file())
    marks = ["", ",", "&&&", ".\n", "(", "%%", "!?", "9"]
    texts = [" ".join(f"{word}{mark}{word}" for word in ("house", "garden", "window")) for mark in marks]
    found = [ids.tolist() for ids in coder.encode(texts)]
    assert found == [coder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    # With and without a space before them; the doubled words of the first text; the marks.
    assert len(coder.known) <= 2 * 3 + 3 + len(marks) - 1


def test_words_of_equal_hash_stay_apart():
    known = Known()
    letters, one, size = np.array([97, 98, 97, 99], np.uint32), np.array([7], np.uint64), np.array([2])
    known.add(one, letters[:2], size, np.array([11, 12, 13]), np.array([3]))
    assert known.find(one, letters[2:], size).tolist() == [-1]
    second = known.add(one, letters[2:], size, np.array([14]), np.array([1]))
    assert known.ids(np.append(second, 0)).tolist() == [14, 11, 12, 13]
    assert known.find(one, letters[:2], size).tolist() in ([0], [-1])
