"""Deobfuscate leetspeak, spaced-out letters and repeated characters with a noisy-channel model.

Each observed character has several candidate replacements, possibly including deletion, which form
a lattice. The Viterbi algorithm finds the path that minimises the sum of the channel and character
model costs. A word is decoded only if it has a leet symbol next to a letter, separated letters, or
a doubled letter. Costs are negative natural log-probabilities.

The character model only captures short n-grams and would overcorrect real words with unusual
spellings, so corpus word frequencies make the final decision on whether a word was obfuscated.
"""

import re
from collections.abc import Callable
from enum import IntFlag, auto
from string import whitespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.filters.characters import CharacterModel, symbol_of
from halfstar.llm.filters.lattices import NOTHING, Lattices
from halfstar.llm.filters.lexicon import Lexicon
from halfstar.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    element_row_indices,
    row_sums,
    run_start_mask,
    to_list_array,
    to_binary_array,
)
from halfstar.llm.support.batches import pieces
from halfstar.llm.support.words import Words

# Maps each leetspeak symbol to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters used to space out letters. An asterisk inside a word may also mask a vowel.
SEPARATORS = " \t*-._"
VOWELS = "aeiou"

LEET_COST = 1.0
MASKED_VOWEL_COST = 2.5
# Costs of keeping a literal digit or symbol among letters: the first in a run, then each later one.
INSERTED_SYMBOL_COST = 11.0
EXTRA_SYMBOL_COST = 5.0
# A separator is usually noise between single characters, but genuine between longer segments.
UNUSUAL_SEPARATOR_COST = 4.0
# A doubled letter is usually genuine, unless a third follows or the preceding pair was collapsed.
DOUBLING_COST = 5.0
EXTRA_REPEAT_COST = 0.1
# Minimum count for a spelling to be in-vocabulary, and maximum length for looking up its variants.
MIN_WORD_FREQUENCY = 5
MAX_WORD_LENGTH = 24

_PUNCTUATION = "!,.:;?"
_TRAILING_CHARS = whitespace + _PUNCTUATION
_DOUBLED_LETTER = re.compile(r"([^\W\d_])\1")
_ORDINARY_SPELLING = re.compile(r"(?:([^\W\d_])(?!\1\1))+")
# Limit the input batch size, since a lattice uses a few hundred bytes per character.
_LATTICE_BYTES = 2**18


class _CharContext(IntFlag):
    """Features of a character's neighbours that the channel model depends on."""

    INNER = auto()
    AMONG_SINGLES = auto()
    BETWEEN_LETTERS = auto()
    AFTER_SIGN = auto()
    REPEATED = auto()
    ONE_OF_THREE = auto()
    AFTER_DOUBLE = auto()


def restore(
    texts: pa.Array, model: CharacterModel, lexicon: Lexicon | None = None
) -> pa.Array:
    """Return each full text deobfuscated, trimmed and lowercased. Nulls become empty strings."""
    units, counts = _split_into_units(Words.of(pc.utf8_lower(texts)))
    encoded = units.dictionary_encode()
    distinct = encoded.dictionary
    is_noisy = _may_be_obfuscated(distinct)
    noisy = distinct.filter(is_noisy)
    decoded = decode_most_likely(noisy, model)
    if lexicon is not None:
        is_changed = pc.not_equal(noisy, decoded)
        originals = noisy.filter(is_changed)
        candidates = decoded.filter(is_changed)
        candidates = _restore_doubled_letters(originals, candidates, lexicon)
        validated = pc.if_else(
            _is_genuine_word(originals, candidates, lexicon), originals, candidates
        )
        decoded = pc.replace_with_mask(decoded, is_changed, validated)
    restored = pc.replace_with_mask(distinct, is_noisy, decoded)
    units_by_text = to_list_array(restored.take(encoded.indices), counts)
    return pc.ascii_rtrim_whitespace(pc.binary_join(units_by_text, ""))


def decode_most_likely(noisy: pa.Array, model: CharacterModel) -> pa.Array:
    """Viterbi-decode each string, preserving trailing punctuation and whitespace."""
    if not len(noisy):
        return noisy
    trimmed = pa.record_batch({"core": pc.utf8_rtrim(noisy, _TRAILING_CHARS)})
    decoded = [
        _decode_lattices(batch["core"], model)
        for batch in pieces([trimmed], _LATTICE_BYTES)
    ]
    pairs = zip(
        noisy.to_pylist(), pc.utf8_length(trimmed["core"]).to_pylist(), strict=True
    )
    suffixes = pa.array([unit[length:] for unit, length in pairs])
    return pc.binary_join_element_wise(pa.concat_arrays(decoded), suffixes, "")


def _decode_lattices(units: pa.Array, model: CharacterModel) -> pa.Array:
    lengths = np.asarray(pc.utf8_length(units), np.int64)
    codepoints = np.frombuffer("".join(units.to_pylist()).encode("utf-32-le"), np.int32)
    if not len(codepoints):
        return units
    # Compute the arcs once per distinct (character, context) pair.
    key_ids, keys = pd.factorize(
        codepoints * 2 ** len(_CharContext)
        + _compute_char_contexts(codepoints, lengths)
    )
    char_contexts = (divmod(key, 2 ** len(_CharContext)) for key in keys.tolist())
    arcs_by_key = [
        _candidate_arcs(chr(codepoint), _CharContext(context))
        for codepoint, context in char_contexts
    ]
    outputs, *costs = zip(*(arc for arcs in arcs_by_key for arc in arcs), strict=True)
    symbols = np.array([symbol_of(char) if char else NOTHING for char in outputs])

    n_arcs = np.array(list(map(len, arcs_by_key)))
    arcs = concat_ranges(lengths_to_offsets(n_arcs)[key_ids], n_arcs[key_ids])
    lattices = Lattices(
        lengths, n_arcs[key_ids], symbols[arcs], np.column_stack(costs)[arcs]
    )
    decoded_chars = pa.array(outputs).take(arcs[lattices.cheapest_paths(model)])
    return pc.binary_join(to_list_array(decoded_chars, lengths), "")


def _compute_char_contexts(codepoints: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    position = concat_ranges(0, lengths)
    length = np.repeat(lengths, lengths)

    def peek(
        offset: int, values: np.ndarray = codepoints, fill_value: int = -1
    ) -> np.ndarray:
        in_bounds = (position + offset >= 0) & (position + offset < length)
        return np.where(in_bounds, np.roll(values, -offset), fill_value)

    char_ids, distinct_codepoints = pd.factorize(codepoints)
    char_classes = [
        (char.isalpha(), char in LEET_SUBSTITUTIONS, char in SEPARATORS + _PUNCTUATION)
        for char in map(chr, distinct_codepoints.tolist())
    ]
    is_letter, is_leet, is_delimiter = np.array(char_classes)[char_ids].T
    flag_masks = {
        _CharContext.INNER: (position > 0) & (position < length - 1),
        _CharContext.AMONG_SINGLES: peek(-2, is_delimiter, True)
        & peek(2, is_delimiter, True),
        _CharContext.BETWEEN_LETTERS: peek(-1, is_letter, False)
        & peek(1, is_letter, False),
        _CharContext.AFTER_SIGN: peek(-1, is_leet, False),
        _CharContext.REPEATED: codepoints == peek(-1),
        _CharContext.ONE_OF_THREE: (codepoints == peek(-2)) | (codepoints == peek(1)),
        _CharContext.AFTER_DOUBLE: (peek(-2) == peek(-3)) & (position > 2),
    }
    return sum(flag.value * mask for flag, mask in flag_masks.items())


def _candidate_arcs(char: str, context: _CharContext) -> list[tuple[str, float, float]]:
    """Return the arcs for one position: each candidate output with its two `Lattices` costs."""
    if char in SEPARATORS and _CharContext.INNER in context:
        likely, unlikely = (
            ("", char) if _CharContext.AMONG_SINGLES in context else (char, "")
        )
        masked_vowels = (
            VOWELS if char == "*" and _CharContext.BETWEEN_LETTERS in context else ""
        )
        costs = {likely: 0.0, unlikely: UNUSUAL_SEPARATOR_COST}
        costs |= dict.fromkeys(masked_vowels, MASKED_VOWEL_COST)
        return [(output, cost, cost) for output, cost in costs.items()]

    costs = {char: 0.0}
    if char in LEET_SUBSTITUTIONS:
        costs[char] = (
            EXTRA_SYMBOL_COST
            if _CharContext.AFTER_SIGN in context
            else INSERTED_SYMBOL_COST
        )
        costs |= dict.fromkeys(LEET_SUBSTITUTIONS[char], LEET_COST)
    arcs = [(output, cost, cost) for output, cost in costs.items()]
    if _CharContext.REPEATED in context:
        deletion_cost = (
            EXTRA_REPEAT_COST if _CharContext.ONE_OF_THREE in context else DOUBLING_COST
        )
        repeat_deletion_cost = (
            EXTRA_REPEAT_COST if _CharContext.AFTER_DOUBLE in context else deletion_cost
        )
        arcs.append(("", deletion_cost, repeat_deletion_cost))
    return arcs


def _restore_doubled_letters(
    noisy: pa.Array, decoded: pa.Array, lexicon: Lexicon
) -> pa.Array:
    """Reinsert one doubled letter into each decoded unit if that yields a more frequent word."""

    def generate_variants(original: str, word: str) -> list[str]:
        doubled = (
            _DOUBLED_LETTER.findall(original)
            if len(word.rstrip()) <= MAX_WORD_LENGTH
            else []
        )
        return [
            word,
            *(
                word[: i + 1] + word[i:]
                for i, char in enumerate(word)
                if char in doubled
            ),
        ]

    variants = pa.array(
        map(generate_variants, noisy.to_pylist(), decoded.to_pylist()),
        pa.list_(pa.string()),
    )
    frequencies = lexicon.sightings(pc.utf8_rtrim(variants.flatten(), _TRAILING_CHARS))
    frequency_order = np.lexsort((-frequencies, variants.value_parent_indices()))
    return variants.flatten().take(frequency_order[np.asarray(variants.offsets)[:-1]])


def _is_genuine_word(
    noisy: pa.Array, decoded: pa.Array, lexicon: Lexicon
) -> np.ndarray:
    """Return whether each unit is a real word rather than an obfuscation of its decoded form.

    An ordinary spelling is replaced only by a much more frequent word. A spelling with symbols or a
    tripled letter is kept only if it is in-vocabulary and at least as frequent as its decoded form.
    """
    noisy, decoded = (
        pc.utf8_rtrim(units, _TRAILING_CHARS) for units in (noisy, decoded)
    )
    noisy_freq = lexicon.sightings(noisy)
    decoded_freq = lexicon.sightings(decoded)
    in_vocabulary = noisy_freq >= MIN_WORD_FREQUENCY
    is_single_word = ~np.array(pc.match_substring_regex(noisy, r"[\s,.:;?]"))
    return np.where(
        _match_python_regex(_ORDINARY_SPELLING.fullmatch, noisy),
        decoded_freq
        < (noisy_freq + 1)
        * np.where(in_vocabulary, np.exp(DOUBLING_COST), MIN_WORD_FREQUENCY),
        in_vocabulary & is_single_word & (noisy_freq >= decoded_freq),
    )


def _split_into_units(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the decoding units and the number of units per text.

    A unit is a word, or a run of single-character words, with its trailing whitespace.
    """
    n_bytes = words.ends - words.starts
    ends_with_punctuation = np.isin(
        words.data[words.ends - 1], list(_PUNCTUATION.encode())
    )
    is_single_char = (
        n_bytes - ends_with_punctuation - (words.data[words.starts] >= 0xC0) <= 1
    )
    is_unit_start = ~is_single_char | run_start_mask(
        is_single_char, element_row_indices(words.counts)
    )
    units = to_binary_array(
        words.data, np.append(words.starts[is_unit_start], len(words.data))
    )
    return units.cast(pa.binary()).view(pa.string()), row_sums(
        is_unit_start, words.counts
    )


def _may_be_obfuscated(units: pa.Array) -> np.ndarray:
    """Return whether each unit contains a letter and matches an obfuscation pattern."""
    leet_chars = re.escape("".join(LEET_SUBSTITUTIONS).replace("!", ""))
    leet_pattern = rf"[{leet_chars}!]\pL|\pL[{leet_chars}]"
    spaced_pattern = rf"[\pL{leet_chars}][*._-]+[\pL{leet_chars}]|\S\s+\S\s+\S"
    is_noisy = np.array(
        pc.match_substring_regex(units, f"{leet_pattern}|{spaced_pattern}")
    )
    is_noisy[is_noisy] = np.array(
        pc.match_substring_regex(units.filter(is_noisy), r"\pL")
    )
    return is_noisy | _match_python_regex(_DOUBLED_LETTER.search, units)


def _match_python_regex(
    match_fn: Callable[[str], re.Match | None], units: pa.Array
) -> np.ndarray:
    """Match each unit with Python's `re`, since Arrow's regex engine lacks backreferences."""
    return np.fromiter(map(bool, map(match_fn, units.to_numpy(False))), bool)
