"""Fill-in-the-middle (FIM) transformation for training left-to-right models to infill (Bavarian et al., 2022).

Each text is split at two word, line or character boundaries, and the middle is moved to the end. A unit boundary
depends only on the classes of two adjacent characters. A wavelet matrix over these class pairs can therefore count
the units of each text with rank queries and find the split points by binary search, without materializing any unit.

Python returns only the counts and split points. Spark does the sampling and builds the output, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    expr,
    lit,
    sha2,
    substring,
    substring_index,
    zeroifnull,
)

from tenantry.functions.columns import derive_columns, first_match, alias_columns
from tenantry.functions.text import contains_any
from tenantry.llm.batches import doc_id, prepare_session, slice_batches
from tenantry.llm.text import WHITE_SPACE, TextBatch, to_code_points
from tenantry.llm.wavelet_matrix import WaveletMatrix

# Character classes. _SOLID is non-whitespace, and _END is a sentinel after the last character of a text.
_SOLID, _BLANK, _LINE_BREAK, _END = range(4)
_CLASS_BITS = 2
# Whether a unit ends at a character, given its class and the next one's. Whitespace belongs to the following word.
_UNIT_ENDS = {
    "word": lambda current, following: following == _END
    or (current == _SOLID and following != _SOLID),
    "line": lambda current, following: following == _END or current == _LINE_BREAK,
    "character": lambda current, following: True,
}
# The order of the parts in each FIM format.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: the sampling rates, the split unit and the marker that precedes each part.

    ``percent`` of the documents are transformed, and ``suffix_first_percent`` of those use the SPM format.
    """

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80
    unit: str = "word"
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_ENDS:
            raise ValueError(f"The unit must be one of {sorted(_UNIT_ENDS)}")
        markers = self.markers.values()
        has_nested_marker = any(
            marker in other for marker, other in permutations(markers, 2)
        )
        marker_suffixes = tuple(
            marker[offset:] for marker in markers for offset in range(1, len(marker))
        )
        if has_nested_marker or any(
            marker.startswith(marker_suffixes) for marker in markers
        ):
            raise ValueError(
                "Markers that contain or overlap one another could not be told apart in the output"
            )

    @property
    def markers(self) -> dict[str, str]:
        """The markers, keyed by part name."""
        return {
            "prefix": self.prefix_marker,
            "suffix": self.suffix_marker,
            "middle": self.middle_marker,
        }


def apply_fim(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Apply FIM, returning ``doc_id``, unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Random draws come from a hash of the seed and the id, so reruns and duplicate rows give the same output. Equal
    split points give an empty middle. The form is ``plain``, with unchanged text and null lengths, if the row is not
    sampled, its id is null, or its text is empty or contains a marker. Null text is treated as empty. Very long texts
    are indexed in full, using memory proportional to their length. Other columns are ignored, and empty input gives
    empty output.
    """
    prepare_session(docs.sparkSession)
    texts_df = docs.select(
        *alias_columns(doc_id=doc_id(), text="coalesce(cast(text AS string), '')")
    )
    hashed_df = derive_columns(
        texts_df,
        digest=sha2(concat(lit(f"{config.seed}:"), col("doc_id").cast("string")), 256),
    )
    draws = [
        conv(substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]
    is_ineligible = expr("doc_id IS NULL OR text = ''") | contains_any(
        "text", config.markers.values()
    )
    rules = [
        (is_ineligible | (draws[2] % 100 >= config.percent), "plain"),
        (draws[3] % 100 < config.suffix_first_percent, "spm"),
    ]
    splits = _cuts(col("text"), zeroifnull(draws[0]), zeroifnull(draws[1]), config.unit)
    split_df = derive_columns(
        hashed_df, form=first_match(rules, "psm"), cuts=splits
    ).select("doc_id", "text", "form", "cuts.*")

    parts = {
        "prefix": expr("substring(text, 1, prefix_chars)"),
        "middle": expr("substring(text, prefix_chars + 1, middle_chars)"),
        "suffix": expr("substring(text, prefix_chars + middle_chars + 1)"),
    }
    marked_parts = {
        name: concat(lit(config.markers[name]), part) for name, part in parts.items()
    }
    outputs = [
        (col("form") == form, concat(*map(marked_parts.get, order)))
        for form, order in FORMS.items()
    ]
    lengths = {
        name: f"if(form = 'plain', NULL, {name})"
        for name in ("prefix_chars", "middle_chars")
    }
    return split_df.select(
        "doc_id",
        "n",
        "form",
        *alias_columns(**lengths, output=first_match(outputs, col("text"))),
    )


def restore(output: Column, form: Column, config: FimConfig = FimConfig()) -> Column:
    """Reconstruct the original text from only the ``output`` and ``form`` columns of ``apply_fim``."""

    def reassemble(order: tuple[str, str, str]) -> Column:
        first_marker, second_marker, last_marker = (
            config.markers[name] for name in order
        )
        before_last = substring_index(output, last_marker, 1)
        parts = {
            order[0]: substring_index(
                substring_index(output, second_marker, 1), first_marker, -1
            ),
            order[1]: substring_index(before_last, second_marker, -1),
            order[2]: substring_index(output, last_marker, -1),
        }
        return concat(parts["prefix"], parts["middle"], parts["suffix"])

    return first_match(
        [(form == name, reassemble(order)) for name, order in FORMS.items()], output
    )


def _cuts(text: Column, first_draw: Column, second_draw: Column, unit: str) -> Column:
    """Pick one unit boundary per draw, and return a struct of the unit count, prefix length and middle length."""
    pairs = product((_SOLID, _BLANK, _LINE_BREAK), (_SOLID, _BLANK, _LINE_BREAK, _END))
    boundary_symbols = np.array(
        [
            current << _CLASS_BITS | following
            for current, following in pairs
            if _UNIT_ENDS[unit](current, following)
        ]
    )

    @arrow_udf("n long, prefix_chars long, middle_chars long")
    def compute_splits(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"text": texts, "one": first_draws, "other": second_draws}
        )
        return pa.concat_arrays(
            [
                _compute_slice_splits(chunk, boundary_symbols)
                for chunk in slice_batches([batch])
            ]
        )

    return compute_splits(text, first_draw, second_draw)


def _compute_slice_splits(
    rows: pa.RecordBatch, boundary_symbols: np.ndarray
) -> pa.StructArray:
    batch = TextBatch.of(rows["text"])
    starts = batch.bounds[:-1]
    ends = batch.bounds[1:] - 1
    matrix = WaveletMatrix(_char_class_pairs(batch.codes, ends), 2 * _CLASS_BITS)
    unit_counts = matrix.count(boundary_symbols, starts, ends)
    split_ranks = np.sort(
        [rows[column].to_numpy() % (unit_counts + 1) for column in ("one", "other")],
        axis=0,
    )
    first, second = matrix.select(
        boundary_symbols, np.tile(starts, 2), np.tile(ends, 2), split_ranks.ravel()
    ).reshape(2, -1)
    return pa.StructArray.from_arrays(
        [unit_counts, first - starts, second - first],
        ["n", "prefix_chars", "middle_chars"],
    )


def _char_class_pairs(codes: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Pack the classes of each character and the next into one symbol."""
    ascii_classes = np.full(128, _SOLID, np.uint8)
    ascii_classes[to_code_points(WHITE_SPACE)] = _BLANK
    ascii_classes[ord("\n")] = _LINE_BREAK
    classes = ascii_classes.take(codes, mode="clip")
    classes[text_ends] = _END
    return classes[:-1] << _CLASS_BITS | classes[1:]
