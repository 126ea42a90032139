"""Generate fill-in-the-middle (FIM) examples (Bavarian et al., 2022).

Each text is split into three parts marked by sentinel tokens, and the middle part is moved to the end.

Split points are computed for a whole block directly on its Arrow buffer, without decoding any text. A sparse index of
multibyte characters converts between code point offsets, used to sample and report splits, and byte offsets, used to
slice. All randomness comes from a hash of the document id, so task retries are deterministic. No shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, permutations, product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    make_valid_utf8,
    substring_index,
    when,
)

from fleetjolt.llm.batches import split_text_batches
from fleetjolt.llm.code_points import ExceptionIndex

PREFIX, MIDDLE, SUFFIX = range(3)
FIM_FORMATS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
"""Output order of the parts in each FIM format. A third format, 'plain', leaves the text unchanged."""

_EXAMPLE_SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


@dataclass(frozen=True)
class Infilling:
    """FIM settings: the split ``unit``, the percentage of texts to rearrange, and the percentage of those using 'spm'.

    The ``sentinels`` mark the start of the prefix, middle and suffix. They must not overlap, or the original text
    could not be restored.
    """

    unit: Literal["line", "char"] = "line"
    seed: int = 0
    rearranged_percent: int = 100
    spm_percent: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in ("line", "char"):
            raise ValueError("the unit must be 'line' or 'char'")
        has_nested_sentinel = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if has_nested_sentinel or any(
            right.startswith(left[start:])
            for left, right in pairs
            for start in range(1, len(left))
        ):
            raise ValueError("the sentinels must not overlap")

    def transform(self, docs: DataFrame) -> DataFrame:
        """Generate one example per input row.

        Returns ``doc_id``, ``n`` (the number of units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

        Both split points are sampled uniformly from the n + 1 unit boundaries, so any part may be empty. A line
        includes its trailing newline. Text that is null, empty or contains a sentinel stays 'plain', with both lengths
        null. Rows with the same id get the same random values, as do all rows with a null id. Invalid UTF-8 bytes are
        replaced with U+FFFD.
        """
        text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
        digest = f"sha2(concat('{self.seed}:', coalesce(string(doc_id), '')), 256)"
        draws = [
            expr(f"bigint(conv(substr({digest}, {1 + 8 * i}, 8), 16, 10))")
            for i in range(4)
        ]
        docs_with_draws = docs.select(
            col("doc_id").cast("bigint"),
            text.alias("text"),
            array(*draws).alias("draws"),
        )

        def transform_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self._examples, split_text_batches(batches))

        return docs_with_draws.mapInArrow(transform_blocks, _EXAMPLE_SCHEMA)

    def restored(self, output: str = "output", form: str = "form") -> Column:
        """Reconstruct an example's original text, using only the sentinels to locate its parts."""
        text = col(output)
        for name, order in FIM_FORMATS.items():
            parts = [
                substring_index(output, sentinel, -1) for sentinel in self.sentinels
            ]
            for part, next_part in pairwise(order):
                parts[part] = substring_index(parts[part], self.sentinels[next_part], 1)
            text = when(col(form) == name, concat(*parts)).otherwise(text)
        return text

    def _examples(self, block: pa.RecordBatch) -> pa.RecordBatch:
        texts = block["text"].cast(pa.string())
        draws = block["draws"].flatten().to_numpy().reshape(-1, 4).T
        content, text_offsets = _get_bytes_and_offsets(texts)
        index = ExceptionIndex.of(content)
        if self.unit == "char":
            unit_offsets = index.to_chars(text_offsets)
            to_bytes = index.to_bytes
        else:
            line_offsets = np.union1d(
                text_offsets, np.flatnonzero(content == ord("\n")) + 1
            )
            unit_offsets = line_offsets.searchsorted(text_offsets)
            to_bytes = line_offsets.take
        unit_counts = np.diff(unit_offsets)
        split_offsets = to_bytes(
            unit_offsets[:-1] + np.sort(draws[:2] % (unit_counts + 1), axis=0)
        )
        part_starts = np.vstack([text_offsets[:-1], split_offsets])
        prefix_chars, middle_chars = np.diff(index.to_chars(part_starts), axis=0)

        is_plain = (unit_counts == 0) | (draws[2] % 100 >= self.rearranged_percent)
        for sentinel in self.sentinels:
            is_plain |= pc.match_substring(texts, sentinel).to_numpy(
                zero_copy_only=False
            )
        formats = np.select(
            [is_plain, draws[3] % 100 < self.spm_percent], ["plain", "spm"], "psm"
        )

        part_offsets = np.append(part_starts.T, len(content)).astype(np.int32)
        parts = pa.StringArray.from_buffers(
            part_starts.size, pa.py_buffer(part_offsets), pa.py_buffer(content)
        )
        output = texts
        for name, order in FIM_FORMATS.items():
            prefix_indices = pa.array(
                np.arange(0, part_starts.size, 3), mask=formats != name
            )
            segments = [
                item
                for part in order
                for item in (
                    self.sentinels[part],
                    parts.take(pc.add(prefix_indices, part)),
                )
            ]
            output = pc.coalesce(pc.binary_join_element_wise(*segments, ""), output)
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n": unit_counts,
                "form": formats,
                "prefix_chars": pa.array(prefix_chars, mask=is_plain),
                "middle_chars": pa.array(middle_chars, mask=is_plain),
                "output": output,
            }
        )


def _get_bytes_and_offsets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, and each text's start offset followed by the final end offset."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
