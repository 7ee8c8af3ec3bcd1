"""Main-text extraction from web pages with a BiLSTM sequence labeller.

Each block is encoded as a feature vector of its hashed tag path, hashed words and a few numeric
features. A bidirectional LSTM processes a page's blocks in order and labels each one using the
whole page as context (following Leonhardt et al., 2020). Extraction requires no shuffle.

No manual labels are needed. A sample of the input is weakly labelled where its markup is
unambiguous, and synthetic pages built from the same words cover pages without semantic markup.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, compress
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    to_utf8_list,
    with_arrow_columns,
)
from meterbook.llm.columns import text_or_empty
from meterbook.llm.html_blocks import (
    FURNITURE,
    UNMARKED,
    ZONES,
    Block,
    Element,
    extract_blocks,
)
from meterbook.llm.lstm import BiLstm
from meterbook.llm.page_layouts import SyntheticPageGenerator
from meterbook.llm.training import Adam, bounded_sample

Page = Sequence[Block]

_PATH_SLOTS, _WORD_SLOTS, _MEASURES = 192, 64, 11
_NUM_FEATURES = len(ZONES) + _PATH_SLOTS + _WORD_SLOTS + _MEASURES


@dataclass(frozen=True)
class LabellerTrainingConfig:
    """Training settings for the labeller. These limits do not apply to extraction.

    Attributes:
        sample_pages: Maximum number of input pages sampled for training.
        max_page_chars: Pages longer than this are excluded from training.
        made_up_pages: Number of synthetic pages generated from the sample's words.
        hidden: LSTM hidden size per direction.
        steps: Number of gradient steps.
        batch_pages: Number of pages per mini-batch.
    """

    sample_pages: int = 150
    max_page_chars: int = 200_000
    made_up_pages: int = 1200
    hidden: int = 24
    steps: int = 400
    batch_pages: int = 24
    seed: int = 0


def train_labeller(
    pages: DataFrame, config: LabellerTrainingConfig = LabellerTrainingConfig()
) -> BiLstm:
    """Train a labeller on a sample of ``html``, or on synthetic pages alone if there is none."""

    def fit(sample: pa.Array) -> list[list[np.ndarray]]:
        return [
            [param.ravel()]
            for param in _fit_labeller(sample[0].as_py(), config).parameters
        ]

    sample_df = (
        bounded_sample(pages.select("page_id", "html"), config.sample_pages)
        .filter(F.length("html") <= config.max_page_chars)
        .agg(F.sort_array(F.collect_set("html")).alias("sample"))
    )
    weights_schema = (
        "from_input array<float>, from_state array<float>, to_output array<float>"
    )
    weights = (
        with_arrow_columns(sample_df, [F.col("sample")], fit, weights_schema)
        .drop("sample")
        .first()
    )
    model = BiLstm(_NUM_FEATURES, config.hidden, np.random.default_rng(config.seed))
    for param, values in zip(model.parameters, weights):
        param.flat = values
    return model


def with_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add a ``text`` column containing the content blocks of ``html``, one per line.

    Null pages, empty pages and pages without content yield an empty string. Malformed HTML is
    parsed on a best-effort basis, and plain text is treated as a single block.
    """

    def extract(htmls: pa.Array) -> list[list[str]]:
        parsed_pages = [extract_blocks(html) for html in htmls.to_pylist()]
        offsets = lengths_to_offsets([len(page) for page in parsed_pages])
        content_masks = np.split(
            labeller.odds(build_block_features(parsed_pages), offsets) > 0,
            offsets[1:-1],
        )
        return [
            [
                "\n".join(b.text for b in compress(*pair))
                for pair in zip(parsed_pages, content_masks)
            ]
        ]

    return with_arrow_columns(pages, [text_or_empty("html")], extract, "text string")


def derive_markup_labels(page: Page) -> np.ndarray:
    """Derive weak labels from markup: 1 for content, 0 for non-content and NaN if ambiguous.

    Boilerplate (``FURNITURE``) is never content. If the container with the most text is marked up
    as article or main, its other blocks are content and unmarked blocks outside it are not.
    """
    zones = np.array([block.element.zone for block in page])
    labels = np.where(zones == FURNITURE, 0, np.nan)
    for container, _ in _find_containers(page)[1].most_common(1):
        if container.zone > UNMARKED:
            labels[zones == UNMARKED] = 0
            labels[(zones != FURNITURE) & _is_inside_containers(page, [container])] = 1
    return labels


def build_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Build one feature row per block: zone, hashed path, hashed words and numeric features."""
    blocks = list(chain(*pages))
    path_features = np.zeros((len(blocks), len(ZONES) + _PATH_SLOTS), np.float32)
    index_cache = {}
    for row, element in enumerate(block.element for block in blocks):
        zone, tag, path = cache_key = element.zone, element.tag, element.path
        if cache_key not in index_cache:
            buckets = (
                crc32(name.encode()) % _PATH_SLOTS for name in (f"{tag}>", *path)
            )
            index_cache[cache_key] = np.array(
                [zone, *(len(ZONES) + bucket for bucket in buckets)]
            )
        path_features[row, index_cache[cache_key]] = 1
    # Weight the zone above the hashed names, which are subject to hash collisions.
    path_features[:, : len(ZONES)] *= 3

    numeric_features = np.array(
        [row for page in pages for row in _numeric_features(page)], np.float32
    )
    return np.hstack(
        [
            path_features,
            _hashed_word_features(blocks),
            numeric_features.reshape(-1, _MEASURES),
        ]
    )


def _hashed_word_features(blocks: Sequence[Block]) -> np.ndarray:
    words = TokenizedTexts.split(
        pa.array([block.text.lower() for block in blocks], pa.string())
    )
    buckets = (
        np.array(list(map(crc32, to_utf8_list(words.distinct))), np.int64) % _WORD_SLOTS
    )
    flat_indices = words.row * _WORD_SLOTS + buckets[words.index]
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_SLOTS).reshape(
        -1, _WORD_SLOTS
    )
    return (counts / (counts.sum(axis=1, keepdims=True) + 4)).astype(np.float32)


def _find_containers(page: Page) -> tuple[list[Element], Counter[Element]]:
    """Return each block's container and the non-link, non-boilerplate text length per container."""
    containers, char_counts = [], Counter()
    for block in page:
        element = block.element
        non_link_chars = len(block.text) - block.link_chars
        is_leaf = element.parent and (
            element.tag == "p" or element.chars <= non_link_chars
        )
        containers.append(element.parent if is_leaf else element)
        if element.zone != FURNITURE:
            char_counts[containers[-1]] += non_link_chars
    return containers, char_counts


def _is_inside_containers(page: Page, containers: Iterable[Element]) -> list[bool]:
    """Return whether each block is inside one of ``containers``, at any depth."""
    is_inside = {None: False, **dict.fromkeys(containers, True)}
    for block in page:
        visited, element = [], block.element
        while element not in is_inside:
            visited.append(element)
            element = element.parent
        is_inside.update(dict.fromkeys(visited, is_inside[element]))
    return [is_inside[block.element] for block in page]


def _numeric_features(page: Page) -> list[tuple[float, ...]]:
    """Compute each block's bias term, length, link density, punctuation and container features."""
    containers, char_counts = _find_containers(page)
    largest, max_chars = max(
        char_counts.items(), key=lambda entry: entry[1], default=(Element(""), 0)
    )
    h1_containers = {
        container
        for container, block in zip(containers, page)
        if block.element.tag == "h1"
    }
    group_keys = [
        (container, block.element.tag) for container, block in zip(containers, page)
    ]
    group_sizes = Counter(group_keys)
    contexts = zip(
        containers,
        [None, *containers],
        group_keys,
        _is_inside_containers(page, [largest]),
        _is_inside_containers(page, h1_containers),
    )
    return [
        (
            1.0,
            min(len(block.text).bit_length(), 12) / 4 - 1.5,
            2 * block.link_chars / len(block.text),
            block.text[-1] in ".!?。",
            4 * ("©" in block.text),
            char_counts[container] / max(max_chars, 1),
            container in h1_containers,
            container is prev_container,
            group_sizes[group_key] > 1,
            in_largest,
            in_h1_container,
        )
        for block, (
            container,
            prev_container,
            group_key,
            in_largest,
            in_h1_container,
        ) in zip(page, contexts)
    ]


def _fit_labeller(sample: Sequence[str], config: LabellerTrainingConfig) -> BiLstm:
    real_pages = [extract_blocks(html) for html in sample]
    words = [word for block in chain(*real_pages) for word in block.text.split()[:20]]
    generator = SyntheticPageGenerator(words, Random(config.seed))
    synthetic_examples = [generator.page() for _ in range(config.made_up_pages)]
    pages, labels = zip(
        *((page, derive_markup_labels(page)) for page in real_pages),
        *synthetic_examples,
    )
    features = build_block_features(pages)
    offsets = lengths_to_offsets([len(page) for page in pages])
    labels = np.concatenate(labels, dtype=np.float32)

    rng = np.random.default_rng(config.seed)
    model = BiLstm(_NUM_FEATURES, config.hidden, rng)
    optimiser = Adam(model.parameters)
    for step in range(config.steps):
        page_indices = rng.integers(len(offsets) - 1, size=config.batch_pages)
        batch = np.concatenate(
            [np.arange(offsets[i], offsets[i + 1]) for i in page_indices]
        )
        grads = model.gradients(
            features[batch],
            lengths_to_offsets(np.diff(offsets)[page_indices]),
            labels[batch],
        )
        optimiser.step(grads, 0.02 * (1 - step / config.steps))
    return model
