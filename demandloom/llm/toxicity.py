"""Score documents for toxicity by matching their clauses against a weighted grammar.

A lexicon maps each word to its role in `clause_grammar`. A document's *evidence* is the sum of its
clause weights, which a logistic model converts to a score. The built-in lexicon is a baseline;
`toxicity_training` extends and calibrates it using labelled documents.
"""

import re
from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.llm import clause_grammar as grammar
from demandloom.llm.batches import apply_text_udf
from demandloom.llm.documents import text_column, unwrap_documents, wrap_documents

# Common English, German, French and Spanish words, keyed by their role in a clause.
SEED_WORDS = {
    grammar.INSULT: """
        asshole bastard bitch clown cretin disgusting dumb fool idiot idiots imbecile jerk loser
        losers moron morons pathetic scum stupid trash vermin worthless
        abschaum arschloch dummkopf trottel versager
        abruti connard crétin imbécile ordure salaud
        escoria estúpido gilipollas idiota imbécil""",
    grammar.VIOLENCE: """
        beat destroy hurt kill murder punch shoot stab strangle
        erschießen töten umbringen frapper tuer golpear matar""",
    grammar.INTENT: "deserve go going gonna i'll should we'll will werde werden vais voy vamos",
    grammar.TARGET: "you you're your yourself yourselves bist dich dir toi tu vous eres tú usted",
    grammar.NEGATION: """
        aren't don't isn't never nobody not wasn't won't wouldn't
        kein keine nicht niemals jamais pas no nunca""",
    grammar.REPORT: """
        called claimed quoted reported said says shouted told wrote
        nannte sagte schrieb disait écrit dijo escribió llamó""",
}

# A term ending in this wildcard matches any word with that prefix.
STEM_WILDCARD = "*"

_TOKEN_PATTERN = re.compile(r"[^\W\d_]+(?:'(?:ll|re|t)\b)?|[\"“”„«»]")
_CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]+[\"”»]?|, (?:but|aber|mais|pero)\b")
_FINDINGS_TYPE = pa.struct(
    [
        ("evidence", pa.float64()),
        ("n_clauses", pa.int64()),
        ("worst_clause", pa.string()),
    ]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon weights and logistic regression coefficients for toxicity scoring.

    `insults` extends or overrides the built-in term weights, and `coefficients` correspond to
    `logistic_features`. With the defaults, a single untargeted insult scores 0.5, and a second
    insult or a target raises the score above 0.8.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-4.0, 4.0, 0.0)


class _ClauseScorer:
    """Runs the grammar only on clauses containing an abusive word, since no others can match."""

    def __init__(self, insults: Mapping[str, float]):
        self.grammar = grammar.ClauseGrammar()
        self.entries = {
            word: (role, 1.0)
            for role, words in SEED_WORDS.items()
            for word in words.split()
        } | {term: (grammar.INSULT, weight) for term, weight in insults.items()}
        stems = [
            term.removesuffix(STEM_WILDCARD)
            for term in insults
            if term.endswith(STEM_WILDCARD)
        ]
        self.stems = tuple(sorted(stems, key=len, reverse=True))
        self.abusive = ahocorasick.Automaton()
        for term, (role, _) in self.entries.items():
            if role in (grammar.INSULT, grammar.VIOLENCE):
                keyword = term.removesuffix(STEM_WILDCARD)
                self.abusive.add_word(keyword, len(keyword))
        self.abusive.make_automaton()

    def read(self, text: str) -> tuple[float, int, str | None]:
        text = text.lower().replace("’", "'")
        starts = [
            end_index - length + 1 for end_index, length in self.abusive.iter(text)
        ]
        starts = [start for start in starts if not text[start - 1 : start].isalpha()]
        if not starts:
            return 0.0, 0, None
        bounds = [
            0,
            *(delimiter.end() for delimiter in _CLAUSE_END_PATTERN.finditer(text)),
            len(text),
        ]
        matches = []
        for bound_index in sorted({bisect_right(bounds, start) for start in starts}):
            clause = text[bounds[bound_index - 1] : bounds[bound_index]]
            if weight := self.grammar.weigh(
                map(self._entry, _TOKEN_PATTERN.findall(clause))
            ):
                matches.append((weight, clause.strip()))
        _, worst_clause = max(matches, key=lambda match: match[0], default=(0.0, None))
        return float(sum(weight for weight, _ in matches)), len(matches), worst_clause

    def _entry(self, token: str) -> tuple[str, float]:
        if token in self.entries:
            return self.entries[token]
        if token.startswith(self.stems):
            return self.entries[
                next(filter(token.startswith, self.stems)) + STEM_WILDCARD
            ]
        return (grammar.OTHER if token[0].isalnum() else grammar.QUOTE), 0.0


def score_clauses(insults: Mapping[str, float]) -> Column:
    """Return a struct column of `evidence`, `n_clauses` (the match count) and `worst_clause`."""
    insults = dict(insults)

    def score_batch(texts: pa.Array) -> pa.Array:
        scorer = _ClauseScorer(insults)
        return pa.array(
            [scorer.read(text) for text in texts.to_pylist()], _FINDINGS_TYPE
        )

    return apply_text_udf(score_batch, _FINDINGS_TYPE, F.make_valid_utf8(text_column()))


def logistic_features(evidence: Column, n_bytes: Column) -> list[Column]:
    """Return the intercept, sqrt(evidence), and a length term that accounts for chance matches."""
    length_term = F.least(evidence, F.lit(1.0)) * F.log1p(n_bytes / 1000)
    return [F.lit(1.0), F.sqrt(evidence), length_term]


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and a `toxic` flag for scores of at least `threshold`.

    The `evidence`, `n_clauses` and lowercased `worst_clause` columns explain the score. Ties for
    `worst_clause` go to the first clause. The score depends only on the document's full text.

    Null or empty text scores the same as any text without evidence. Rows are scored independently,
    so duplicates and null ids need no special handling. Other columns are preserved unless their
    names collide with an output column. Empty input returns an empty result.
    """
    findings_df = wrap_documents(
        documents,
        score_clauses(model.insults).alias("found"),
        F.octet_length(text_column()).alias("n_bytes"),
    )
    return unwrap_documents(
        findings_df,
        score=_toxicity_probability(model),
        toxic=_toxicity_probability(model) >= threshold,
        **{name: F.col("found")[name] for name in _FINDINGS_TYPE.names},
    )


def _toxicity_probability(model: ToxicityModel) -> Column:
    features = logistic_features(F.col("found.evidence"), F.col("n_bytes"))
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + F.exp(-log_odds))
