"""The filters that near-duplicate pairs pass before their texts are read again; all sets are made up."""

import numpy as np
import pytest

from lakeloom.llm import near_duplicates


def summaries(tokens, rarest, percent):
    masks = np.frombuffer(near_duplicates.prefix_masks(tokens, rarest, percent), np.uint8)
    return near_duplicates.part_sums(tokens)[None], masks[None]


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_pass_every_filter(percent):
    rng = np.random.default_rng(percent)
    for size in (1, 2, 9, 40, 400):
        for _ in range(20):
            union = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            rarest = rng.integers(0, 9, len(union)).astype(np.uint8)
            apart = rng.permutation(len(union))[:int(len(union) * (100 - percent) / 100)]
            cut = rng.integers(0, len(apart) + 1)
            (a_parts, a_masks), (b_parts, b_masks) = (
                summaries(np.delete(union, out), np.delete(rarest, out), percent) for out in (apart[:cut], apart[cut:]))
            sizes = np.array([2 * len(union) - len(apart)])
            assert near_duplicates.may_be_linked(a_parts, b_parts, a_masks, b_masks, sizes, percent).all()


@pytest.mark.parametrize("order", [0, 1])
def test_each_further_order_rejects_pairs(order):
    parts, sizes = np.zeros((1, near_duplicates.PARTS), np.uint8), np.array([200])
    a = np.ones((1, 2, near_duplicates.MASK // 8), np.uint8)
    b = a.copy()
    assert near_duplicates.may_be_linked(parts, parts, a.reshape(1, -1), b.reshape(1, -1), sizes, 90).all()
    b[0, order] = 2
    assert not near_duplicates.may_be_linked(parts, parts, a.reshape(1, -1), b.reshape(1, -1), sizes, 90).any()


def test_pairs_grow_with_the_number_of_near_copies_and_not_with_its_square(spark, monkeypatch):
    rng, compared = np.random.default_rng(3), []
    base = [f"w{i}" for i in range(300)]
    texts = []
    for copy in range(200):
        text = list(base)
        for at in rng.integers(0, len(base), 3):
            text[at] = f"edit{copy}x{at}"
        texts.append((copy, " ".join(text)))
    possible = near_duplicates.possible

    def counted(pairs, rows, percent):
        compared.append(pairs.count())
        return possible(pairs, rows, percent)

    monkeypatch.setattr(near_duplicates, "possible", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), shingle=3, percent=90)
    assert {r.component_id for r in found.collect()} == {0}
    assert 0 < sum(compared) <= 20 * len(texts)


def test_each_component_keeps_its_closest_pairs():
    owners, apart = np.array([5, 7, 5, 7, 5, 9]), np.array([3, 1, 0, 2, 1, 8])
    assert near_duplicates.closest_of_each(owners, apart, 1).tolist() == [False, True, True, False, False, True]
    assert near_duplicates.closest_of_each(owners, apart, 2).tolist() == [False, True, True, True, True, True]
