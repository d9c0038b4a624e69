"""A bidirectional LSTM that tells article blocks from the rest of a page.

It reads the sequence of a page's blocks in both directions, so each block is judged
in the context of the whole page.  A block's input is a vector of its tag path and one of
its hashed words.  Everything is NumPy; training takes seconds and is repeatable.
"""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import numpy as np

from labelwise.llm.html_blocks import Block, page_blocks
from labelwise.llm.page_samples import sample_page

PATH_SIZE, WORD_SIZE, HIDDEN = 192, 16, 16
SIZE = PATH_SIZE + WORD_SIZE + 3
#: Labelled sample pages that the labeller is fitted on, and passes over them.
TRAINING_PAGES, PASSES, BATCH = 1500, 6, 50


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SIZE, np.float32)
    for word in path:
        vector[zlib.crc32(word.encode()) % PATH_SIZE] = 1
    return vector


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: tag path, share of hashed words, length, linked share and place."""
    out = np.zeros((len(blocks), SIZE), np.float32)
    for i, block in enumerate(blocks):
        words = np.fromiter(map(zlib.crc32, block.text.lower().encode().split()), np.int64)
        out[i, :PATH_SIZE] = _path_vector(block.path)
        out[i, PATH_SIZE:-3] = np.bincount(words % WORD_SIZE, minlength=WORD_SIZE) / max(1, len(words))
        out[i, -3:] = min(np.log1p(len(words)) / 6, 1.5), min(block.linked / len(block.text), 1), i / len(blocks)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, mask: np.ndarray, w: np.ndarray, keep: bool = False):
    """States of one direction: ``x`` is (time, page, input); masked steps pass the state on."""
    steps, pages = x.shape[:2]
    h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
    out, memory = np.zeros((steps, pages, HIDDEN), np.float32), []
    inputs = x @ w[:x.shape[2]] + w[-1]
    for t in range(steps):
        z = inputs[t] + h @ w[x.shape[2]:-1]
        i, f, o = np.split(_sigmoid(z[:, :3 * HIDDEN]), 3, axis=1)
        g = np.tanh(z[:, 3 * HIDDEN:])
        m = mask[t][:, None]
        new = f * c + i * g
        if keep:
            memory.append((h, c, i, f, o, g, np.tanh(new)))
        h, c = np.where(m, o * np.tanh(new), h), np.where(m, new, c)
        out[t] = h
    return out, memory


def _gradient(x, mask, w, memory, d_out):
    """Gradient of ``w`` by back-propagation through time."""
    d_w = np.zeros_like(w)
    recurrent = w[x.shape[2]:-1]
    d_h, d_c = np.zeros_like(memory[0][0]), np.zeros_like(memory[0][0])
    for t in range(len(memory) - 1, -1, -1):
        h, c, i, f, o, g, tanh_c = memory[t]
        m = mask[t][:, None]
        d_h = d_h + d_out[t]
        own_h, own_c = d_h * m, d_c * m + d_h * m * o * (1 - tanh_c ** 2)
        d_z = np.concatenate([own_c * g * i * (1 - i), own_c * c * f * (1 - f), own_h * tanh_c * o * (1 - o),
                              own_c * i * (1 - g ** 2)], axis=1)
        d_w[:x.shape[2]] += x[t].T @ d_z
        d_w[x.shape[2]:-1] += h.T @ d_z
        d_w[-1] += d_z.sum(axis=0)
        d_h, d_c = np.where(m, d_z @ recurrent.T, d_h), np.where(m, own_c * f, d_c)
    return d_w


class BlockLabeller:
    """Weights of both directions and of the output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        shape = (SIZE + HIDDEN + 1, 4 * HIDDEN)
        self.weights = [rng.normal(0, 0.15, s).astype(np.float32) for s in (shape, shape, (2 * HIDDEN + 1, 1))]

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), SIZE), np.float32)
        mask = np.zeros(x.shape[:2], bool)
        for i, page in enumerate(pages):
            x[:len(page), i], mask[:len(page), i] = page, True
        return x, mask

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the probability of each block to belong to the article."""
        x, mask = self._padded(pages)
        ahead, back, top = self.weights
        states = np.concatenate([_run(x, mask, ahead)[0], _run(x[::-1], mask[::-1], back)[0][::-1]], axis=2)
        p = _sigmoid(states @ top[:-1] + top[-1])[..., 0]
        return [p[:len(page), i] for i, page in enumerate(pages)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], passes: int, seed: int = 7) -> None:
        """Fit by Adam on batches of pages of similar length."""
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        batches = [order[i:i + BATCH] for i in range(0, len(order), BATCH)]
        rng, step = random.Random(seed), 0
        for _ in range(passes):
            rng.shuffle(batches)
            for batch in batches:
                step += 1
                x, mask = self._padded([pages[i] for i in batch])
                y = np.zeros(mask.shape, np.float32)
                for k, i in enumerate(batch):
                    y[:len(labels[i]), k] = labels[i]
                ahead, back, top = self.weights
                out_a, memory_a = _run(x, mask, ahead, keep=True)
                out_b, memory_b = _run(x[::-1], mask[::-1], back, keep=True)
                states = np.concatenate([out_a, out_b[::-1]], axis=2)
                error = (_sigmoid(states @ top[:-1] + top[-1])[..., 0] - y) * mask / mask.sum()
                d_states = error[..., None] * top[:-1, 0]
                flat = error.reshape(-1, 1)
                d_top = np.concatenate([states.reshape(len(flat), -1).T @ flat, flat.sum(axis=0, keepdims=True)])
                gradients = [_gradient(x, mask, ahead, memory_a, d_states[..., :HIDDEN]),
                             _gradient(x[::-1], mask[::-1], back, memory_b, d_states[::-1, :, HIDDEN:]), d_top]
                for w, g, (m, v) in zip(self.weights, gradients, moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)


def labelled_pages(n: int, seed: int) -> tuple[list[list[Block]], list[np.ndarray]]:
    """Blocks and labels (1: article) of ``n`` invented pages."""
    rng = random.Random(seed)
    pages = [page_blocks(sample_page(rng)) for _ in range(n)]
    labels = [np.array([not b.text.startswith("~") for b in page], np.float32) for page in pages]
    return [[b._replace(text=b.text.lstrip("~")) for b in page] for page in pages], labels


@lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    pages, labels = labelled_pages(TRAINING_PAGES, seed=11)
    labeller = BlockLabeller()
    labeller.fit([block_vectors(p) for p in pages], labels, PASSES)
    return labeller
