"""Very long texts: results stay exact and the time stays in proportion to the length."""

from __future__ import annotations

from time import process_time

import numpy as np

from mirrorfolio.llm import decontamination, page_text, secrets


def growth(work, sizes: tuple[int, int] = (4_000, 32_000)) -> float:
    """How many times longer ``work`` takes on eight times the size (the best of three runs each)."""
    times = []
    for size in sizes:
        runs = []
        for _ in range(3):
            start = process_time()
            work(size)
            runs.append(process_time() - start)
        times.append(min(runs))
    return times[1] / max(times[0], 1e-3)


def test_common_beginnings_equal_brute_force():
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 9, 400)
    a, b = np.r_[rng.integers(0, 9, 30), passage, rng.integers(0, 2, 90), np.zeros(100, int)], np.r_[passage[51:], np.zeros(80, int), passage]
    at_a, at_b = (m.ravel() for m in np.meshgrid(np.arange(0, len(a), 3), np.arange(0, len(b), 3)))
    most = rng.integers(0, 500, len(at_a))
    longest = []
    for i, j, limit in zip(at_a, at_b, most):
        size = min(len(a) - i, len(b) - j, limit)
        differs = np.flatnonzero(a[i : i + size] != b[j : j + size])
        longest.append(differs[0] if len(differs) else size)
    found = decontamination.common(decontamination.Numbers(a), at_a, decontamination.Numbers(b), at_b, most)
    assert found.tolist() == longest and max(longest) > 300


def test_long_copied_items_and_repeated_words():
    def copied(size: int) -> None:
        text = " ".join(f"w{n * n % 9973}x{n % 7}" for n in range(size)).encode()
        items = decontamination.ItemWindows([("long", text)])
        ((words, hits, found, longest, at),) = items.matches([b"before " + text + b" after"])
        assert (words, len(hits), found, longest, at) == (size + 2, size, {"long"}, size, 1)

    def repeated(size: int) -> None:
        text = b"again " * size
        ((words, hits, found, longest, at),) = decontamination.ItemWindows([("same", text)]).matches([text])
        assert (words, len(hits), found, longest, at) == (size, size, {"same"}, size, 0)

    assert growth(copied) < 30 and growth(repeated) < 30  # 64 would be the square


def test_pages_with_many_open_and_stray_tags():
    assert growth(lambda size: page_text.Blocks("<div>text</section>" * size)) < 30
    assert page_text.Blocks("<div><p>one</b><p>two</div></div>three<li>four").texts == ["one", "two", "three", "four"]


def test_long_account_names_stay_whole():
    text = f"user={'n' * 200} pass=made-up"  # invented for the test
    assert (0, 205, "identifier") in secrets.linked_spans(text, secrets.base_spans(text))
