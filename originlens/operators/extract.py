"""The load's extract: filter, six left joins, distinct, classification.

The flow mirrors the daily load:

1. ``filter_proposals`` keeps the allowed partners and the issue period
   (both predicates reach the Parquet scan).
2. ``enrich`` left-joins the four small lookups (broadcast after a size
   check) and the two proposal-keyed satellites (shuffle joins that share
   one partitioning on ``proposta_id``).
3. ``star_extract`` drops the id and keeps distinct 13-column rows.
4. ``classify`` normalises the occupation and adds the income band.

``proposal_grain_staging`` is the one-row-per-proposal variant.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from originlens.functions.classify import income_band, occupation_class
from originlens.functions.periods import HISTORY_END, HISTORY_START, Period, in_periods
from originlens.sources.schemas import EXTRACT
from originlens.sources.tables import Sources

# Originating partners whose proposals the load takes in (exact bytes).
PARTNERS = ("PARCEIRO_REGIAO_NORTE", "PARCEIRO_REGIAO_SUL", "PARCEIRO_CARTAO")

# Channel text used when the channel is unknown (NULL key, orphan key or NULL text).
DEFAULT_CHANNEL = "Balcao"

EXTRACT_COLUMNS = tuple(f.name for f in EXTRACT.fields)

# 64-bit words of the table that tells whose satellite rows a load needs, at most.
MAX_WORDS = 1 << 20

WHOLE_HISTORY: tuple[Period, ...] = ((HISTORY_START, HISTORY_END),)


def filter_proposals(
    proposals: DataFrame,
    periods: Iterable[Period] = WHOLE_HISTORY,
    partners: Sequence[str] = PARTNERS,
) -> DataFrame:
    """Proposals of the allowed partners issued inside one of ``periods``.

    Text compares byte for byte; NULL partners and NULL dates are dropped.
    """
    return proposals.where(
        F.col("id_agente_originador").isin(*partners) & in_periods("data_emissao", periods)
    )


def narrow_satellites(
    src: Sources, periods: Iterable[Period] = WHOLE_HISTORY, partners: Sequence[str] = PARTNERS
) -> Sources:
    """``src`` with satellites cut to about the rows of the proposals in ``periods``.

    Where ids grow with time, a month's proposals lie close together and the
    Parquet scan skips what lies outside their id range. Inside the range, only
    rows whose id may belong to these proposals go on to the joins' shuffles.
    """
    wanted = filter_proposals(src.proposals, periods, partners).select("proposta_id")
    low, high, count = wanted.agg(F.min("proposta_id"), F.max("proposta_id"), F.count("proposta_id")).first()
    near = F.col("proposta_id").between(*[F.lit(i).cast("bigint") for i in (low, high)])
    occupations, scores = (
        keep_likely_ids(satellite.where(near), wanted, count) for satellite in (src.occupations, src.scores)
    )
    return replace(src, occupations=occupations, scores=scores)


def keep_likely_ids(rows: DataFrame, wanted: DataFrame, count: int, keys: Sequence[str] = ("proposta_id",)) -> DataFrame:
    """``rows`` whose id (``keys``, NULLs equal) is among the ``count`` ids of ``wanted``, and a few others.

    Each wanted id sets one bit of a table that every task gets, so no row is
    shuffled to be dropped. Ids that share a bit with a wanted one stay. The table
    has 16 bits an id and a bounded size; where it would be too full to tell ids
    apart, all rows stay.
    """
    if count > MAX_WORDS * 32:
        return rows
    words = min(max(count // 4, 1), MAX_WORDS)
    place = F.pmod(F.xxhash64(*keys), F.lit(words * 64))
    word, bit = F.shiftright(place, 6).alias("_word"), F.expr(f"shiftleft(1L, cast(xxhash64({', '.join(keys)}) & 63 as int))").alias("_bit")
    table = wanted.select(word, bit).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    likely = rows.select("*", word, bit).join(F.broadcast(table), "_word").where(F.col("_bits").bitwiseAND(F.col("_bit")) != 0)
    return likely.select(*rows.columns)


def joined_row_counts(
    src: Sources, by: Column, periods: Iterable[Period] = WHOLE_HISTORY, partners: Sequence[str] = PARTNERS
) -> DataFrame:
    """Rows that ``enrich`` gives per ``by`` (``linhas_juntadas``), without building them.

    A proposal gives one row for each pair of its satellite rows, and a side
    without rows counts as one. Both satellites are counted together, so a task
    holds one table of counts and joins once, and only counts above one are
    sorted for the join: a proposal without such a count gives one row.
    """
    occupations = src.occupations.select("proposta_id", F.lit(True).alias("_occupation"))
    scores = src.scores.select("proposta_id", F.lit(False).alias("_occupation"))
    sizes = occupations.unionByName(scores).groupBy("proposta_id").agg(
        (F.greatest(F.count_if("_occupation"), F.lit(1)) * F.greatest(F.count_if(~F.col("_occupation")), F.lit(1))).alias("_pairs")
    )
    several = sizes.where(F.col("_pairs") > 1).hint("merge")
    rows = filter_proposals(src.proposals, periods, partners).join(several, "proposta_id", "left")
    pairs = F.coalesce("_pairs", F.lit(1))
    return rows.groupBy(by).agg(F.sum(pairs).cast("bigint").alias("linhas_juntadas"))


def _lookups(src: Sources) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    st = src.lookup("statuses").select(
        F.col("id").alias("_status_key"),
        F.col("codigo_status").alias("status_codigo"),
        "descricao_status",
    )
    ph = src.lookup("phases").select(F.col("id").alias("_phase_key"), "nome_fase_analise")
    rs = src.lookup("reasons").select(F.col("id").alias("_reason_key"), "descricao_motivo_recusa")
    ch = src.lookup("channels").select(F.col("id").alias("_channel_key"), "descricao_canal")
    return st, ph, rs, ch


def join_lookups(src: Sources, proposals: DataFrame) -> DataFrame:
    """Left-join status, phase, refusal reason and channel text to proposals."""
    st, ph, rs, ch = _lookups(src)
    return (
        proposals.join(st, F.col("status_id") == F.col("_status_key"), "left")
        .join(ph, F.col("fase_atual_id") == F.col("_phase_key"), "left")
        .join(rs, F.col("motivo_recusa_id") == F.col("_reason_key"), "left")
        .join(ch, F.col("canal_id") == F.col("_channel_key"), "left")
    )


def _project(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    cols = [
        "id_lojista",
        "id_agente_originador",
        "data_emissao",
        F.date_format("data_emissao", "yyyyMM").alias("safra_referencia"),
        "status_codigo",
        "descricao_status",
        "nome_fase_analise",
        "classe_profissional",
        "renda_informada",
        "descricao_motivo_recusa",
        F.coalesce(F.col("descricao_canal"), F.lit(DEFAULT_CHANNEL)).alias("canal_atendimento"),
        "limite_credito_aprovado",
        "perfil_score",
    ]
    return df.select(*keep, *cols)


def enrich_filtered(
    src: Sources,
    filtered: DataFrame,
    occupations: DataFrame,
    scores: DataFrame,
    keep: Sequence[str] = ("proposta_id",),
) -> DataFrame:
    """Join already-filtered proposals to lookups and the given satellites.

    Returns the ``keep`` columns of ``filtered``, then the 13 extract columns.
    """
    # The satellites are as large as the fact table: join them by key with a
    # sort-merge join (one shuffle on proposta_id shared by both joins, spills
    # under memory pressure) instead of letting a small test size pick a
    # broadcast. They are joined before the lookups, so the shuffle carries
    # the proposals' narrow id columns rather than the lookup texts.
    occ = occupations.select("proposta_id", "classe_profissional", "renda_informada").hint("merge")
    sco = scores.select("proposta_id", "perfil_score").hint("merge")
    joined = join_lookups(src, filtered.join(occ, "proposta_id", "left").join(sco, "proposta_id", "left"))
    return _project(joined, keep)


def enrich(
    src: Sources,
    periods: Iterable[Period] = WHOLE_HISTORY,
    partners: Sequence[str] = PARTNERS,
) -> DataFrame:
    """Filtered proposals with lookups and satellites, before any de-duplication.

    A proposal with ``a`` occupation rows and ``b`` score rows gives ``a*b``
    rows; no row is removed. Columns: ``proposta_id`` then the 13 extract columns.
    """
    filtered = filter_proposals(src.proposals, periods, partners)
    return enrich_filtered(src, filtered, src.occupations, src.scores)


def star_extract(
    src: Sources,
    periods: Iterable[Period] = WHOLE_HISTORY,
    partners: Sequence[str] = PARTNERS,
    marks: Sequence[str] = (),
) -> DataFrame:
    """Distinct 13-column extract rows (NULLs compare equal).

    Proposals alike in all 13 columns merge into one row, while a proposal
    with several satellite rows gives several rows. ``marks`` names boolean
    columns of the proposals to keep: a row has a mark when one of its
    proposals has it, so several sets of proposals can share one extract.
    """
    filtered = filter_proposals(src.proposals, periods, partners)
    # Only distinct satellite values per proposal can reach distinct extract
    # rows, so each satellite is reduced first: the partial aggregation
    # collapses repeated rows before any shuffle, and a proposal with very
    # many satellite rows no longer multiplies them in one join task.
    occ = src.occupations.select("proposta_id", "classe_profissional", "renda_informada").distinct()
    sco = src.scores.select("proposta_id", "perfil_score").distinct()
    rows = enrich_filtered(src, filtered, occ, sco, keep=marks)
    if not marks:
        return rows.distinct()
    return rows.groupBy(*EXTRACT_COLUMNS).agg(*[F.bool_or(m).alias(m) for m in marks])


def classify(extract: DataFrame) -> DataFrame:
    """Staging rows: occupation normalised in place and ``faixa_renda`` added.

    Classification runs after the distinct, so rows that only become equal
    here are kept apart.
    """
    cols = [
        occupation_class("classe_profissional").alias("classe_profissional") if c == "classe_profissional" else c
        for c in extract.columns
    ]
    return extract.select(*cols, income_band("renda_informada").alias("faixa_renda"))


def classified_extract(
    src: Sources,
    periods: Iterable[Period] = WHOLE_HISTORY,
    partners: Sequence[str] = PARTNERS,
    marks: Sequence[str] = (),
) -> DataFrame:
    """The staging rows for ``periods``: ``classify(star_extract(...))``."""
    return classify(star_extract(src, periods, partners, marks))


def first_occupation(occupations: DataFrame) -> DataFrame:
    """One occupation row per proposal: the lowest (occupation, income), NULLs last.

    A minimum over an ordering struct, so partial aggregation reduces each
    proposal's rows before the shuffle, however many rows one proposal has.
    """
    key = F.struct(
        F.col("classe_profissional").isNull().alias("_no_class"),
        F.col("classe_profissional").alias("classe_profissional"),
        F.col("renda_informada").isNull().alias("_no_income"),
        F.col("renda_informada").alias("renda_informada"),
    )
    lowest = occupations.groupBy("proposta_id").agg(F.min(key).alias("_k"))
    return lowest.select("proposta_id", "_k.classe_profissional", "_k.renda_informada")


def first_score(scores: DataFrame) -> DataFrame:
    """One score per proposal: the lowest profile text, NULL only when all are NULL."""
    return scores.groupBy("proposta_id").agg(F.min("perfil_score").alias("perfil_score"))


def proposal_grain_staging(
    src: Sources,
    periods: Iterable[Period] = WHOLE_HISTORY,
    partners: Sequence[str] = PARTNERS,
) -> DataFrame:
    """Exactly one classified row per filtered proposal, keeping ``proposta_id``.

    Each satellite first keeps one row per proposal, so nothing fans out and
    no distinct is needed.
    """
    filtered = filter_proposals(src.proposals, periods, partners)
    rows = enrich_filtered(src, filtered, first_occupation(src.occupations), first_score(src.scores))
    return classify(rows)
