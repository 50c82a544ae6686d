"""Order MinHash fingerprints: sketches of a text that resemble each other as the edit distance is small.

K-mers are numbered by occurrence and hashed. Each of ``BINS`` ranges of hashes keeps its
few least k-mers, puts them back into text order and hashes them as one tuple. Two texts
agree on a tuple only where they hold the same k-mers in the same order.

K-mers are made of words, and where none are set apart by spaces, of short runs of characters
that begin at each character. In a short text one edit would change most of these, so it also
has a second sketch of character k-mers, by which two short texts are compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 64  # six bits of a hash
SPACE = r"[\x20\x09-\x0D]+"
#: Texts of up to so many characters are short.
SHORT = 256

# Letters of scripts without spaces between words: Thai to Burmese, Khmer, Tai scripts, Chinese and Japanese.
_DENSE = r"\u0E00-\u109F\u1780-\u17FF\u1950-\u19FF\u1A20-\u1AAF\u2E80-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
# Over 32 other characters without a space are no word either.
_LONG = rf"(?=[^ {_DENSE}]{{33}})"
_WORDS = rf"(?s)(?=([{_DENSE}]{{1,4}}|{_LONG}.{{4}}|[^ {_DENSE}]+))(?:[{_DENSE}]|{_LONG}.|[^ {_DENSE}]+)"
_RUNS = r"(?s)(?=(.{1,3}))."

# A k-mer is one long: 33 bits of hash above the 31 bits of its place in the text.
_PLACE = (1 << 31) - 1
_HASH = ~_PLACE
_BIN = -1 << 58

# A sketch's int: whether its k-mers are characters, six bits of its bin, and those of its tuple's hash.
_TUPLE = 17
_CHARACTERS = 1 << (_TUPLE + 6)


def _long(x: int) -> Column:
    return F.lit(x).cast("long")


def sketch(text: Column, *, size: int = 2, tuple_size: int = 2) -> Column:
    """One int for each bin that holds a k-mer: the bin in the upper bits, 17 bits of its tuple's hash below.

    A text of w words has w k-mers of ``size`` words, the last ones cut short by its end. A short
    text's character k-mers have bins of their own. The sketch of a null
    text is that of an empty one. Long texts need no special care: the work grows with
    the number of words, times its logarithm for sorting.
    """
    # Each step reads the last one's array several times; transform over a one-element array names it.
    def named(value: Column, use) -> Column:
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def at(array: Column, i: Column) -> Column:
        return F.get(array, i)

    def kmers(words: Column, size: int) -> Column:
        return F.sort_array(F.transform(words, lambda w, i: F.xxhash64(w, *(at(words, i + j) for j in range(1, size))).bitwiseAND(_long(_HASH)).bitwiseOR(i.cast("long"))))

    def numbered(found: Column) -> Column:
        n = F.size(found)
        begins = F.filter(F.sequence(F.lit(0), n), lambda i: (i == 0) | (i == n) | (at(found, i).bitwiseAND(_long(_HASH)) != at(found, i - 1).bitwiseAND(_long(_HASH))))
        runs = named(begins, lambda b: F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda begin, k: F.transform(
            F.slice(found, begin + 1, at(b, k + 1) - begin),
            lambda x, occurrence: F.xxhash64(F.shiftright(x, 31), occurrence).bitwiseAND(_long(_HASH)).bitwiseOR(x.bitwiseAND(_long(_PLACE))),
        )))
        return F.sort_array(F.flatten(runs))

    def least(found: Column) -> Column:
        first = F.filter(found, lambda x, i: (i < tuple_size) | (F.shiftright(x, 58) != F.shiftright(at(found, i - tuple_size), 58)))
        # Within a bin by place: bin, place, and the other 27 bits of the hash.
        return F.sort_array(F.transform(first, lambda x: x.bitwiseAND(_long(_BIN)).bitwiseOR(F.shiftleft(x.bitwiseAND(_long(_PLACE)), 27)).bitwiseOR(F.shiftright(x, 31).bitwiseAND(_long((1 << 27) - 1)))))

    def tuples(found: Column) -> Column:
        same = lambda i, j: F.shiftright(at(found, i + j), 58) == F.shiftright(at(found, i), 58)
        ids = lambda i: [F.when(same(i, j), at(found, i + j).bitwiseAND(_long((1 << 27) - 1))) for j in range(tuple_size)]
        begins = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: (i == 0) | (F.shiftright(at(found, i), 58) != F.shiftright(at(found, i - 1), 58)))
        return F.transform(begins, lambda i: (F.shiftrightunsigned(at(found, i), 58) * (1 << _TUPLE) + F.xxhash64(*ids(i)).bitwiseAND(_long((1 << _TUPLE) - 1))).cast("int"))

    def sketched(clean: Column, pattern: str, size: int) -> Column:
        pieces = F.when(clean == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(clean, F.lit(pattern), F.lit(1)))
        return named(pieces, lambda words: named(kmers(words, size), lambda k: named(numbered(k), lambda m: named(least(m), tuples))))

    def both(clean: Column) -> Column:
        characters = F.transform(sketched(clean, _RUNS, 1), lambda x: x + F.lit(_CHARACTERS))
        return F.concat(sketched(clean, _WORDS, size), F.when(F.length(clean) <= SHORT, characters).otherwise(F.array().cast("array<int>")))

    return named(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")), both)


def as_text(sketched: Column) -> Column:
    """A sketch as one string of six hexadecimal digits for each of its ints."""
    return F.array_join(F.transform(sketched, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of bins, of those that either text fills, on whose tuple both agree; 0 to 1.

    Two short texts are compared by their characters, all others by their words.
    """
    bins = lambda x: F.transform(x, lambda y: F.shiftright(y, _TUPLE))
    share = lambda x, y: F.size(F.array_intersect(x, y)) / F.size(F.array_union(bins(x), bins(y)))
    characters = lambda x: F.filter(x, lambda y: y >= _CHARACTERS)
    words = lambda x: F.filter(x, lambda y: y < _CHARACTERS)
    short = lambda x: F.exists(x, lambda y: y >= _CHARACTERS)
    return F.when(short(a) & short(b), share(characters(a), characters(b))).otherwise(share(words(a), words(b)))
