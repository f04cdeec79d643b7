"""The same reports written as plain SQL over the source tables.

Each constant is one self-contained query over the source tables registered
as views under their own names (``proposta_credito``, ``status_proposta``,
...), in a dialect DuckDB runs. They state what the DataFrame reports return
in a second, independent form, so tests can compare the two row for row.
The history runs from 2023-01-01 to 2024-12-31 as in ``reports``.
"""

from __future__ import annotations

# Proposals the load takes in: allowed partners, issue date in the history.
def _filtered(proposals: str) -> str:
    return f"""
SELECT *
FROM {proposals}
WHERE id_agente_originador IN ('PARCEIRO_REGIAO_NORTE', 'PARCEIRO_REGIAO_SUL', 'PARCEIRO_CARTAO')
  AND data_emissao BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
"""


# Filtered proposals joined to the four lookups and the given satellite relations.
def _enriched(proposals: str, occupations: str = "classe_profissional_cliente",
              scores: str = "resultado_motor_credito") -> str:
    return f"""
SELECT p.proposta_id, p.id_lojista, p.id_agente_originador, p.data_emissao,
       strftime(p.data_emissao, '%Y%m') AS safra_referencia,
       s.codigo_status AS status_codigo, s.descricao_status, f.nome_fase_analise,
       o.classe_profissional, o.renda_informada, m.descricao_motivo_recusa,
       COALESCE(c.descricao_canal, 'Balcao') AS canal_atendimento,
       p.limite_credito_aprovado, r.perfil_score
FROM ({_filtered(proposals)}) p
LEFT JOIN status_proposta s ON p.status_id = s.id
LEFT JOIN fase_analise_proposta f ON p.fase_atual_id = f.id
LEFT JOIN motivo_recusa m ON p.motivo_recusa_id = m.id
LEFT JOIN canal_atendimento c ON p.canal_id = c.id
LEFT JOIN ({occupations}) o ON p.proposta_id = o.proposta_id
LEFT JOIN ({scores}) r ON p.proposta_id = r.proposta_id
"""


def _star(proposals: str) -> str:
    return f"""
SELECT DISTINCT id_lojista, id_agente_originador, data_emissao, safra_referencia, status_codigo,
       descricao_status, nome_fase_analise, classe_profissional, renda_informada,
       descricao_motivo_recusa, canal_atendimento, limite_credito_aprovado, perfil_score
FROM ({_enriched(proposals)})
"""


PARTNER_PERIOD_FILTER_SQL = _filtered("proposta_credito")

# Filtered proposals left-joined to the four lookups and both satellites.
ENRICHED_PROPOSAL_ROWS_SQL = _enriched("proposta_credito")

# The load's distinct 13-column extract.
STAR_EXTRACT_SQL = _star("proposta_credito")


def _income_value(text: str) -> str:
    """SQL expression: the stated income text read as a double, 0 when unreadable."""
    t = f"trim(replace({text}, ',', '.'), ' ')"
    return f"""(CASE
        WHEN lower({t}) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('Infinity' AS DOUBLE)
        WHEN lower({t}) IN ('-inf', '-infinity') THEN CAST('-Infinity' AS DOUBLE)
        WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace({t}, '[.]([eE]|$)', '.0\\1') AS DOUBLE)
        ELSE CAST(0 AS DOUBLE) END)"""


def _income_band(text: str) -> str:
    v = _income_value(text)
    return f"""(CASE
        WHEN {v} >= 5500 THEN 'MAIS DE 5 S.M.'
        WHEN {v} >= 4400 THEN '4 A 5 S.M.'
        WHEN {v} >= 3300 THEN '3 A 4 S.M.'
        WHEN {v} >= 2200 THEN '2 A 3 S.M.'
        WHEN {v} >= 1100 THEN '1 A 2 S.M.'
        ELSE 'MENOS DE 1 S.M.' END)"""


def _occupation_class(text: str) -> str:
    return f"""(CASE WHEN upper({text}) IN ('EMPREGADO', 'AUTONOMO', 'APOSENTADO, PENSIONISTA', 'FUNCIONARIO PUBLICO')
        THEN upper({text}) ELSE 'OUTROS' END)"""


def _outcome(code: str) -> str:
    return f"""(CASE {code}
        WHEN 'APR' THEN 'APPROVED' WHEN 'REC' THEN 'REFUSED'
        WHEN 'ANA' THEN 'PENDING' WHEN 'PEN' THEN 'PENDING'
        WHEN 'ABA' THEN 'ABANDONED' WHEN 'CAN' THEN 'ABANDONED'
        WHEN 'EXP' THEN 'EXPIRED' ELSE 'UNKNOWN' END)"""


def _refusal_group(text: str) -> str:
    folded = f"strip_accents(upper({text}))"
    return f"""(CASE WHEN {text} IS NULL THEN NULL
        WHEN contains({folded}, 'BUREAU') OR contains({folded}, 'NEGATIVADO') THEN 'RESTRICAO EM BUREAU'
        WHEN contains({folded}, 'SCORE') OR contains({folded}, 'PONTUACAO') THEN 'SCORE'
        WHEN contains({folded}, 'DIVERGEN') THEN 'DADOS DIVERGENTES'
        WHEN contains({folded}, 'RENDA') THEN 'RENDA INCOMPATIVEL'
        ELSE 'OUTROS' END)"""


# Numeric value of every distinct stated-income text.
INCOME_PARSE_SQL = f"""
SELECT renda_informada, {_income_value('renda_informada')} AS renda_valor
FROM (SELECT DISTINCT renda_informada FROM classe_profissional_cliente)
"""

# Income band of every distinct stated-income text.
INCOME_BAND_SQL = f"""
SELECT renda_informada, {_income_band('renda_informada')} AS faixa_renda
FROM (SELECT DISTINCT renda_informada FROM classe_profissional_cliente)
"""

# Class of every distinct occupation text.
OCCUPATION_CLASS_SQL = f"""
SELECT classe_profissional, {_occupation_class('classe_profissional')} AS classe_normalizada
FROM (SELECT DISTINCT classe_profissional FROM classe_profissional_cliente)
"""

# Outcome of every status.
OUTCOME_CLASSIFICATION_SQL = f"""
SELECT id, codigo_status, descricao_status, {_outcome('codigo_status')} AS resultado
FROM status_proposta
"""

# Business group of every refusal reason.
REFUSAL_NORMALISATION_SQL = f"""
SELECT id, descricao_motivo_recusa, {_refusal_group('descricao_motivo_recusa')} AS grupo_recusa
FROM motivo_recusa
"""

def _classify(rows: str, keep_id: bool = False) -> str:
    return f"""
SELECT {'proposta_id, ' if keep_id else ''}id_lojista, id_agente_originador, data_emissao, safra_referencia,
       status_codigo, descricao_status, nome_fase_analise,
       {_occupation_class('classe_profissional')} AS classe_profissional,
       renda_informada, descricao_motivo_recusa, canal_atendimento, limite_credito_aprovado,
       perfil_score, {_income_band('renda_informada')} AS faixa_renda
FROM ({rows})
"""


def _daily(staging: str) -> str:
    return f"""
SELECT id_lojista, id_agente_originador, data_emissao, status_codigo, descricao_status,
       classe_profissional, faixa_renda, descricao_motivo_recusa, canal_atendimento,
       limite_credito_aprovado, perfil_score, CAST(count(*) AS BIGINT) AS quantidade_propostas
FROM ({staging})
GROUP BY ALL
"""


# Staging rows: the distinct extract, occupation normalised, income banded.
CLASSIFIED_EXTRACT_SQL = _classify(STAR_EXTRACT_SQL)

# The daily count table over the whole history.
DAILY_PROPOSAL_COUNT_SQL = _daily(CLASSIFIED_EXTRACT_SQL)

# Staging at proposal grain: each satellite reduced to its lowest row per proposal first.
PROPOSAL_GRAIN_STAGING_SQL = _classify(
    _enriched(
        "proposta_credito",
        occupations="""SELECT proposta_id, classe_profissional, renda_informada FROM (
            SELECT *, row_number() OVER (PARTITION BY proposta_id
                ORDER BY classe_profissional ASC NULLS LAST, renda_informada ASC NULLS LAST) AS rn
            FROM classe_profissional_cliente) WHERE rn = 1""",
        scores="SELECT proposta_id, min(perfil_score) AS perfil_score FROM resultado_motor_credito GROUP BY proposta_id",
    ),
    keep_id=True,
)

# Daily rows with their outcome and weight, the base of the dashboard metrics.
_WEIGHTED_DAILY = f"""
SELECT *, {_outcome('status_codigo')} AS resultado, quantidade_propostas AS w
FROM ({DAILY_PROPOSAL_COUNT_SQL})
"""

# Overview per partner plus one all-partner row.
ORIGINATION_OVERVIEW_SQL = f"""
SELECT id_agente_originador, submetidas, criadas, aprovadas,
       CASE WHEN submetidas = 0 THEN NULL ELSE aprovadas / submetidas END AS taxa_bruta
FROM (
  SELECT id_agente_originador,
         CAST(sum(w) AS BIGINT) AS submetidas,
         CAST(sum(CASE WHEN resultado <> 'ABANDONED' THEN w ELSE 0 END) AS BIGINT) AS criadas,
         CAST(sum(CASE WHEN resultado = 'APPROVED' THEN w ELSE 0 END) AS BIGINT) AS aprovadas
  FROM ({_WEIGHTED_DAILY})
  GROUP BY GROUPING SETS ((id_agente_originador), ())
)
"""

# Approval rate per partner and month, abandoned and expired left out.
APPROVAL_RATE_SQL = f"""
SELECT id_agente_originador, safra, elegiveis, aprovadas,
       CASE WHEN elegiveis = 0 THEN NULL ELSE aprovadas / elegiveis END AS taxa_aprovacao,
       CASE WHEN submetidas = 0 THEN NULL ELSE aprovadas / submetidas END AS taxa_bruta
FROM (
  SELECT id_agente_originador, CAST(date_trunc('month', data_emissao) AS DATE) AS safra,
         sum(w) AS submetidas,
         CAST(sum(CASE WHEN resultado NOT IN ('ABANDONED', 'EXPIRED') THEN w ELSE 0 END) AS BIGINT) AS elegiveis,
         CAST(sum(CASE WHEN resultado = 'APPROVED' THEN w ELSE 0 END) AS BIGINT) AS aprovadas
  FROM ({_WEIGHTED_DAILY})
  GROUP BY ALL
)
"""

# Five-step conversion funnel.
CONVERSION_FUNNEL_SQL = f"""
WITH totals AS (
  SELECT CAST(sum(w) AS BIGINT) AS submetidas,
         CAST(sum(CASE WHEN resultado <> 'ABANDONED' THEN w ELSE 0 END) AS BIGINT) AS criadas,
         CAST(sum(CASE WHEN resultado NOT IN ('ABANDONED', 'EXPIRED') THEN w ELSE 0 END) AS BIGINT) AS elegiveis,
         CAST(sum(CASE WHEN resultado IN ('APPROVED', 'REFUSED') THEN w ELSE 0 END) AS BIGINT) AS decididas,
         CAST(sum(CASE WHEN resultado = 'APPROVED' THEN w ELSE 0 END) AS BIGINT) AS aprovadas
  FROM ({_WEIGHTED_DAILY})
), steps AS (
  SELECT 1 AS etapa, 'submetidas' AS nome_etapa, submetidas AS propostas, submetidas AS total FROM totals
  UNION ALL SELECT 2, 'criadas', criadas, submetidas FROM totals
  UNION ALL SELECT 3, 'elegiveis', elegiveis, submetidas FROM totals
  UNION ALL SELECT 4, 'decididas', decididas, submetidas FROM totals
  UNION ALL SELECT 5, 'aprovadas', aprovadas, submetidas FROM totals
)
SELECT CAST(etapa AS INTEGER) AS etapa, nome_etapa, propostas,
       CASE WHEN lag(propostas) OVER (ORDER BY etapa) = 0 THEN NULL
            ELSE propostas / lag(propostas) OVER (ORDER BY etapa) END AS conversao_etapa,
       CASE WHEN total = 0 THEN NULL ELSE propostas / total END AS conversao_total
FROM steps
"""

# Refused proposals and share per refusal group.
REFUSAL_MIX_SQL = f"""
SELECT grupo_recusa, recusas, recusas / sum(recusas) OVER () AS participacao
FROM (
  SELECT {_refusal_group('descricao_motivo_recusa')} AS grupo_recusa, CAST(sum(w) AS BIGINT) AS recusas
  FROM ({_WEIGHTED_DAILY})
  WHERE resultado = 'REFUSED'
  GROUP BY 1
)
"""

# Top ten raw refusal reasons per partner, ties kept.
REFUSAL_RANKING_SQL = f"""
SELECT id_agente_originador, descricao_motivo_recusa, recusas, posicao
FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY id_agente_originador ORDER BY recusas DESC) AS INTEGER) AS posicao
  FROM (
    SELECT id_agente_originador, descricao_motivo_recusa, CAST(sum(w) AS BIGINT) AS recusas
    FROM ({_WEIGHTED_DAILY})
    WHERE resultado = 'REFUSED' AND descricao_motivo_recusa IS NOT NULL
    GROUP BY ALL
  )
)
WHERE posicao <= 10
"""

# Exposure and mean approved limit per partner plus one all-partner row.
CREDIT_EXPOSURE_SQL = f"""
SELECT id_agente_originador, aprovadas_com_limite, exposicao,
       CASE WHEN aprovadas_com_limite = 0 THEN NULL
            ELSE CAST(exposicao AS DOUBLE) / aprovadas_com_limite END AS limite_medio
FROM (
  SELECT id_agente_originador, CAST(sum(w) AS BIGINT) AS aprovadas_com_limite,
         CAST(sum(limite_credito_aprovado * w) AS DECIMAL(38, 2)) AS exposicao
  FROM ({_WEIGHTED_DAILY})
  WHERE resultado = 'APPROVED' AND limite_credito_aprovado IS NOT NULL
  GROUP BY GROUPING SETS ((id_agente_originador), ())
)
"""

# One row per version id, the earliest arrival kept.
FEED_VERSION_DEDUP_SQL = """
SELECT * EXCLUDE (rn)
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY versao_id
    ORDER BY recebido_em, proposta_id NULLS FIRST, id_lojista NULLS FIRST, id_agente_originador NULLS FIRST,
      data_emissao NULLS FIRST, status_id NULLS FIRST, fase_atual_id NULLS FIRST, motivo_recusa_id NULLS FIRST,
      canal_id NULLS FIRST, limite_credito_aprovado NULLS FIRST, atualizado_em NULLS FIRST) AS rn
  FROM proposta_credito_alteracao
)
WHERE rn = 1
"""

# The current proposal table: each proposal's latest version over the snapshot.
CHANGE_FEED_UPSERT_SQL = f"""
WITH latest AS (
  SELECT * EXCLUDE (rn)
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY proposta_id ORDER BY atualizado_em DESC NULLS LAST, versao_id DESC) AS rn
    FROM ({FEED_VERSION_DEDUP_SQL})
  )
  WHERE rn = 1
)
SELECT proposta_id, id_lojista, id_agente_originador, data_emissao, status_id, fase_atual_id,
       motivo_recusa_id, canal_id, limite_credito_aprovado
FROM latest
UNION ALL
SELECT p.*
FROM proposta_credito p
WHERE p.proposta_id NOT IN (SELECT proposta_id FROM latest)
"""

def _performance(by: str) -> str:
    return f"""
SELECT {by}, CAST(sum(w) AS BIGINT) AS propostas,
       CAST(sum(CASE WHEN resultado = 'APPROVED' THEN w ELSE 0 END) AS BIGINT) AS aprovadas,
       sum(CASE WHEN resultado NOT IN ('ABANDONED', 'EXPIRED') THEN w ELSE 0 END) AS elegiveis,
       CAST(COALESCE(sum(CASE WHEN resultado = 'APPROVED' AND limite_credito_aprovado IS NOT NULL
                              THEN limite_credito_aprovado * w END), 0) AS DECIMAL(38, 2)) AS exposicao
FROM (SELECT *, CAST(date_trunc('month', data_emissao) AS DATE) AS mes FROM ({_WEIGHTED_DAILY}))
GROUP BY {by}
"""


def _rated(by: str, rank_partition: str, rank_order: str) -> str:
    return f"""
SELECT {by}, propostas, aprovadas,
       CASE WHEN elegiveis = 0 THEN NULL ELSE aprovadas / elegiveis END AS taxa_aprovacao,
       CASE WHEN propostas = 0 THEN NULL ELSE aprovadas / propostas END AS taxa_bruta,
       exposicao,
       CAST(rank() OVER ({rank_partition} ORDER BY {rank_order} DESC) AS INTEGER) AS posicao
FROM ({_performance(by)})
"""


# Per sales channel, ranked by approvals.
CHANNEL_PERFORMANCE_SQL = _rated("canal_atendimento", "", "aprovadas")

# Per store, ranked by exposure over all stores.
STORE_PERFORMANCE_SQL = _rated("id_lojista", "", "exposicao")

# Per partner and month, ranked within the month by approvals.
PARTNER_PERFORMANCE_SQL = _rated("id_agente_originador, mes", "PARTITION BY mes", "aprovadas")

# Top ten stores by approvals per month, ties kept.
STORE_MONTH_TOPK_SQL = f"""
SELECT mes, id_lojista, aprovadas, posicao
FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY mes ORDER BY aprovadas DESC) AS INTEGER) AS posicao
  FROM (
    SELECT CAST(date_trunc('month', data_emissao) AS DATE) AS mes, id_lojista, CAST(sum(w) AS BIGINT) AS aprovadas
    FROM ({_WEIGHTED_DAILY})
    WHERE resultado = 'APPROVED' AND id_lojista IS NOT NULL
    GROUP BY ALL
  )
)
WHERE posicao <= 10
"""

# Proposals whose occupation or score satellite holds more than one distinct row.
SATELLITE_FANOUT_REPORT_SQL = """
WITH occ AS (
  SELECT proposta_id, count(*) AS total FROM classe_profissional_cliente GROUP BY proposta_id
), occ_distinct AS (
  SELECT proposta_id, count(*) AS n FROM (SELECT DISTINCT * FROM classe_profissional_cliente) GROUP BY proposta_id
), sco AS (
  SELECT proposta_id, count(*) AS total FROM resultado_motor_credito GROUP BY proposta_id
), sco_distinct AS (
  SELECT proposta_id, count(*) AS n FROM (SELECT DISTINCT * FROM resultado_motor_credito) GROUP BY proposta_id
)
SELECT p.proposta_id,
       CAST(COALESCE(od.n, 0) AS BIGINT) AS linhas_classe,
       CAST(COALESCE(sd.n, 0) AS BIGINT) AS linhas_score,
       CAST(COALESCE(o.total, 0) AS BIGINT) AS linhas_total_classe,
       CAST(COALESCE(s.total, 0) AS BIGINT) AS linhas_total_score
FROM proposta_credito p
LEFT JOIN occ o ON p.proposta_id = o.proposta_id
LEFT JOIN occ_distinct od ON p.proposta_id = od.proposta_id
LEFT JOIN sco s ON p.proposta_id = s.proposta_id
LEFT JOIN sco_distinct sd ON p.proposta_id = sd.proposta_id
WHERE COALESCE(od.n, 0) > 1 OR COALESCE(sd.n, 0) > 1
"""

# Daily counts over the current proposals after every landed version.
UPSERTED_DAILY_COUNT_SQL = _daily(_classify(_star(f"({CHANGE_FEED_UPSERT_SQL})")))


# Proposals with versions, by snapshot outcome and current outcome.
STATUS_TRANSITIONS_SQL = f"""
WITH versioned AS (SELECT DISTINCT proposta_id FROM proposta_credito_alteracao),
current AS ({CHANGE_FEED_UPSERT_SQL})
SELECT CASE WHEN p.proposta_id IS NULL THEN NULL ELSE {_outcome('so.codigo_status')} END AS resultado_anterior,
       {_outcome('sc.codigo_status')} AS resultado_atual,
       CAST(count(*) AS BIGINT) AS propostas
FROM versioned v
JOIN current c ON c.proposta_id = v.proposta_id
LEFT JOIN proposta_credito p ON p.proposta_id = v.proposta_id
LEFT JOIN status_proposta so ON so.id = p.status_id
LEFT JOIN status_proposta sc ON sc.id = c.status_id
GROUP BY 1, 2
"""

# Versions per issue month landing at or after the month's last reload.
LATE_CHANGE_REPORT_SQL = f"""
SELECT mes, versoes, versoes_atrasadas,
       CASE WHEN versoes = 0 THEN NULL ELSE versoes_atrasadas / versoes END AS participacao
FROM (
  SELECT CAST(date_trunc('month', data_emissao) AS DATE) AS mes,
         CAST(count(*) AS BIGINT) AS versoes,
         CAST(count(*) FILTER (WHERE recebido_em >= CAST(date_trunc('month', data_emissao) + INTERVAL 1 MONTH AS TIMESTAMP))
              AS BIGINT) AS versoes_atrasadas
  FROM ({FEED_VERSION_DEDUP_SQL})
  WHERE data_emissao BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY 1
)
"""

# Refused proposals per month and refusal group, with the group's share of the month.
REFUSAL_GROUP_TREND_SQL = f"""
SELECT mes, grupo_recusa, recusas, recusas / sum(recusas) OVER (PARTITION BY mes) AS participacao
FROM (
  SELECT CAST(date_trunc('month', data_emissao) AS DATE) AS mes,
         {_refusal_group('descricao_motivo_recusa')} AS grupo_recusa, CAST(sum(w) AS BIGINT) AS recusas
  FROM ({_WEIGHTED_DAILY})
  WHERE resultado = 'REFUSED'
  GROUP BY 1, 2
)
"""

# Monthly exposure with the previous calendar month's exposure.
EXPOSURE_MONTHLY_TREND_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', data_emissao) AS DATE) AS mes,
         CAST(sum(CASE WHEN resultado = 'APPROVED' AND limite_credito_aprovado IS NOT NULL THEN w ELSE 0 END)
              AS BIGINT) AS aprovadas_com_limite,
         CAST(COALESCE(sum(CASE WHEN resultado = 'APPROVED' AND limite_credito_aprovado IS NOT NULL
                                THEN limite_credito_aprovado * w END), 0) AS DECIMAL(38, 2)) AS exposicao
  FROM ({_WEIGHTED_DAILY})
  GROUP BY 1
)
SELECT m.mes, m.aprovadas_com_limite, m.exposicao,
       CASE WHEN m.aprovadas_com_limite = 0 THEN NULL
            ELSE CAST(m.exposicao AS DOUBLE) / m.aprovadas_com_limite END AS limite_medio,
       prev.exposicao AS exposicao_mes_anterior
FROM m LEFT JOIN m prev ON prev.mes = CAST(m.mes - INTERVAL 1 MONTH AS DATE)
"""


# Weighted measures shared by the metric statements.
_SUBMITTED = "sum(w)"
_ELIGIBLE = "sum(CASE WHEN resultado NOT IN ('ABANDONED', 'EXPIRED') THEN w ELSE 0 END)"
_APPROVED = "sum(CASE WHEN resultado = 'APPROVED' THEN w ELSE 0 END)"


def _rate(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) END"


_MONTHLY = f"SELECT *, CAST(date_trunc('month', data_emissao) AS DATE) AS mes FROM ({_WEIGHTED_DAILY})"

# Five-step funnel per partner and month.
PARTNER_VINTAGE_FUNNEL_SQL = f"""
WITH t AS (
  SELECT id_agente_originador, mes,
         CAST({_SUBMITTED} AS BIGINT) AS s1,
         CAST(sum(CASE WHEN resultado <> 'ABANDONED' THEN w ELSE 0 END) AS BIGINT) AS s2,
         CAST({_ELIGIBLE} AS BIGINT) AS s3,
         CAST(sum(CASE WHEN resultado IN ('APPROVED', 'REFUSED') THEN w ELSE 0 END) AS BIGINT) AS s4,
         CAST({_APPROVED} AS BIGINT) AS s5
  FROM ({_MONTHLY})
  GROUP BY 1, 2
), steps AS (
  SELECT id_agente_originador, mes, 1 AS etapa, 'submetidas' AS nome_etapa, s1 AS propostas, NULL AS anterior, s1 AS total FROM t
  UNION ALL SELECT id_agente_originador, mes, 2, 'criadas', s2, s1, s1 FROM t
  UNION ALL SELECT id_agente_originador, mes, 3, 'elegiveis', s3, s2, s1 FROM t
  UNION ALL SELECT id_agente_originador, mes, 4, 'decididas', s4, s3, s1 FROM t
  UNION ALL SELECT id_agente_originador, mes, 5, 'aprovadas', s5, s4, s1 FROM t
)
SELECT id_agente_originador, mes, CAST(etapa AS INTEGER) AS etapa, nome_etapa, propostas,
       CASE WHEN anterior IS NULL OR anterior = 0 THEN NULL ELSE propostas / anterior END AS conversao_etapa,
       CASE WHEN total = 0 THEN NULL ELSE propostas / total END AS conversao_total
FROM steps
"""

# Approval rate by occupation class (rows) and income band (columns).
PROFILE_APPROVAL_CROSSTAB_SQL = f"""
WITH cells AS (
  SELECT classe_profissional, faixa_renda, {_rate(_APPROVED, _ELIGIBLE)} AS taxa
  FROM ({_WEIGHTED_DAILY})
  GROUP BY 1, 2
)
SELECT classe_profissional,
       max(CASE WHEN faixa_renda = 'MENOS DE 1 S.M.' THEN taxa END) AS taxa_menos_de_1,
       max(CASE WHEN faixa_renda = '1 A 2 S.M.' THEN taxa END) AS taxa_1_a_2,
       max(CASE WHEN faixa_renda = '2 A 3 S.M.' THEN taxa END) AS taxa_2_a_3,
       max(CASE WHEN faixa_renda = '3 A 4 S.M.' THEN taxa END) AS taxa_3_a_4,
       max(CASE WHEN faixa_renda = '4 A 5 S.M.' THEN taxa END) AS taxa_4_a_5,
       max(CASE WHEN faixa_renda = 'MAIS DE 5 S.M.' THEN taxa END) AS taxa_mais_de_5
FROM cells
GROUP BY 1
"""

# Income-band mix per month with each band's approval rate.
INCOME_BAND_MIX_MONTHLY_SQL = f"""
SELECT mes, faixa_renda, propostas, propostas / sum(propostas) OVER (PARTITION BY mes) AS participacao, taxa_aprovacao
FROM (
  SELECT mes, faixa_renda, CAST({_SUBMITTED} AS BIGINT) AS propostas, {_rate(_APPROVED, _ELIGIBLE)} AS taxa_aprovacao
  FROM ({_MONTHLY})
  GROUP BY 1, 2
)
"""

# Approval by vintage month and score profile.
VINTAGE_SCORE_APPROVAL_SQL = f"""
SELECT mes, perfil_score, CAST({_SUBMITTED} AS BIGINT) AS propostas, CAST({_ELIGIBLE} AS BIGINT) AS elegiveis,
       CAST({_APPROVED} AS BIGINT) AS aprovadas, {_rate(_APPROVED, _ELIGIBLE)} AS taxa_aprovacao
FROM ({_MONTHLY})
GROUP BY 1, 2
"""

# Refusal groups per socio-economic profile.
REFUSAL_GROUP_BY_PROFILE_SQL = f"""
SELECT classe_profissional, faixa_renda, grupo_recusa, recusas,
       recusas / sum(recusas) OVER (PARTITION BY classe_profissional, faixa_renda) AS participacao
FROM (
  SELECT classe_profissional, faixa_renda, {_refusal_group('descricao_motivo_recusa')} AS grupo_recusa,
         CAST(sum(w) AS BIGINT) AS recusas
  FROM ({_WEIGHTED_DAILY})
  WHERE resultado = 'REFUSED'
  GROUP BY 1, 2, 3
)
"""

# Monthly volume and approval rate against the previous calendar month.
MONTHLY_COMPARISON_SQL = f"""
WITH m AS (
  SELECT mes, CAST({_SUBMITTED} AS BIGINT) AS propostas, {_rate(_APPROVED, _ELIGIBLE)} AS taxa_aprovacao
  FROM ({_MONTHLY})
  GROUP BY 1
)
SELECT m.mes, m.propostas, m.taxa_aprovacao, p.propostas AS propostas_mes_anterior,
       p.taxa_aprovacao AS taxa_aprovacao_mes_anterior,
       CASE WHEN p.propostas IS NULL OR p.propostas = 0 THEN NULL ELSE m.propostas / p.propostas - 1 END AS variacao_propostas
FROM m LEFT JOIN m p ON p.mes = CAST(m.mes - INTERVAL 1 MONTH AS DATE)
"""

# Daily volume and approval rate with month-to-date running sums.
DAILY_TREND_SQL = f"""
WITH d AS (
  SELECT data_emissao, CAST({_SUBMITTED} AS BIGINT) AS propostas, CAST({_ELIGIBLE} AS BIGINT) AS elegiveis,
         CAST({_APPROVED} AS BIGINT) AS aprovadas
  FROM ({_WEIGHTED_DAILY})
  GROUP BY 1
), r AS (
  SELECT *,
    CAST(sum(propostas) OVER (PARTITION BY date_trunc('month', data_emissao) ORDER BY data_emissao) AS BIGINT) AS propostas_mes,
    CAST(sum(elegiveis) OVER (PARTITION BY date_trunc('month', data_emissao) ORDER BY data_emissao) AS BIGINT) AS elegiveis_mes,
    CAST(sum(aprovadas) OVER (PARTITION BY date_trunc('month', data_emissao) ORDER BY data_emissao) AS BIGINT) AS aprovadas_mes
  FROM d
)
SELECT data_emissao, propostas, elegiveis, aprovadas, {_rate('aprovadas', 'elegiveis')} AS taxa_aprovacao,
       propostas_mes, elegiveis_mes, aprovadas_mes, {_rate('aprovadas_mes', 'elegiveis_mes')} AS taxa_aprovacao_mes
FROM r
"""


def _count_outcome(name: str) -> str:
    return f"CAST(count(*) FILTER (WHERE resultado = '{name}') AS BIGINT)"


_STAGING_OUTCOME = f"SELECT *, {_outcome('status_codigo')} AS resultado FROM ({CLASSIFIED_EXTRACT_SQL})"

# Volume and outcome per review phase, over staging rows.
PHASE_BREAKDOWN_SQL = f"""
SELECT nome_fase_analise, CAST(count(*) AS BIGINT) AS total,
       {_count_outcome('APPROVED')} AS aprovadas, {_count_outcome('REFUSED')} AS recusadas,
       {_count_outcome('PENDING')} AS pendentes, {_count_outcome('ABANDONED')} AS abandonadas,
       {_count_outcome('EXPIRED')} AS expiradas, {_count_outcome('UNKNOWN')} AS desconhecidas
FROM ({_STAGING_OUTCOME})
GROUP BY 1
"""

# Decision-engine shares per vintage, over staging rows.
DECISION_ENGINE_INDICATORS_SQL = f"""
SELECT safra_referencia, elegiveis,
       CASE WHEN elegiveis = 0 THEN NULL ELSE auto_aprovadas / elegiveis END AS pre_aprovadas,
       CASE WHEN elegiveis = 0 THEN NULL ELSE na_mesa / elegiveis END AS mesa,
       CASE WHEN elegiveis = 0 THEN NULL ELSE recusas_diretas / elegiveis END AS recusa_direta
FROM (
  SELECT safra_referencia,
         CAST(count(*) FILTER (WHERE resultado NOT IN ('ABANDONED', 'EXPIRED')) AS BIGINT) AS elegiveis,
         count(*) FILTER (WHERE resultado = 'APPROVED' AND nome_fase_analise = 'PRE-APROVACAO') AS auto_aprovadas,
         count(*) FILTER (WHERE resultado NOT IN ('ABANDONED', 'EXPIRED') AND nome_fase_analise = 'MESA DE CREDITO') AS na_mesa,
         count(*) FILTER (WHERE resultado = 'REFUSED' AND nome_fase_analise IS DISTINCT FROM 'MESA DE CREDITO') AS recusas_diretas
  FROM ({_STAGING_OUTCOME})
  GROUP BY 1
)
"""

# Proposal count and share by class and band, with both margins and the total.
PROFILE_DISTRIBUTION_SQL = f"""
SELECT classe_profissional, faixa_renda, nivel, propostas,
       propostas / max(CASE WHEN nivel = 3 THEN propostas END) OVER () AS participacao
FROM (
  SELECT classe_profissional, faixa_renda, CAST(grouping(classe_profissional, faixa_renda) AS INTEGER) AS nivel,
         CAST(sum(w) AS BIGINT) AS propostas
  FROM ({_WEIGHTED_DAILY})
  GROUP BY CUBE (classe_profissional, faixa_renda)
)
"""

# Exposure and mean limit per class and band, class subtotals and the total.
EXPOSURE_BY_PROFILE_SQL = f"""
SELECT classe_profissional, faixa_renda,
       CAST(CASE grouping(classe_profissional, faixa_renda) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS nivel,
       CAST(sum(w) AS BIGINT) AS aprovadas_com_limite,
       CAST(sum(limite_credito_aprovado * w) AS DECIMAL(38, 2)) AS exposicao,
       CASE WHEN sum(w) = 0 THEN NULL ELSE CAST(sum(limite_credito_aprovado * w) AS DOUBLE) / sum(w) END AS limite_medio
FROM ({_WEIGHTED_DAILY})
WHERE resultado = 'APPROVED' AND limite_credito_aprovado IS NOT NULL
GROUP BY ROLLUP (classe_profissional, faixa_renda)
"""

# Score cut-off table accumulated from the best profile to the worst.
SCORE_CUTOFF_TABLE_SQL = f"""
WITH p AS (
  SELECT perfil_score, CAST({_SUBMITTED} AS BIGINT) AS propostas, CAST({_ELIGIBLE} AS BIGINT) AS elegiveis,
         CAST({_APPROVED} AS BIGINT) AS aprovadas,
         CAST(COALESCE(sum(CASE WHEN resultado = 'APPROVED' AND limite_credito_aprovado IS NOT NULL
                                THEN limite_credito_aprovado * w END), 0) AS DECIMAL(38, 2)) AS exposicao
  FROM ({_WEIGHTED_DAILY})
  GROUP BY 1
), o AS (
  SELECT *, CAST(CASE perfil_score WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4
                 WHEN 'E' THEN 5 WHEN 'REVISAO' THEN 6
                 ELSE 6 + row_number() OVER (ORDER BY COALESCE(perfil_score IN ('A', 'B', 'C', 'D', 'E', 'REVISAO'), false),
                                                      perfil_score NULLS LAST) END AS INTEGER) AS ordem
  FROM p
)
SELECT perfil_score, ordem, propostas, elegiveis, aprovadas, {_rate('aprovadas', 'elegiveis')} AS taxa_aprovacao,
       exposicao,
       CAST(sum(propostas) OVER (ORDER BY ordem) AS BIGINT) AS propostas_acum,
       CAST(sum(aprovadas) OVER (ORDER BY ordem) AS BIGINT) AS aprovadas_acum,
       CAST(sum(elegiveis) OVER (ORDER BY ordem) AS BIGINT) AS elegiveis_acum,
       {_rate('sum(aprovadas) OVER (ORDER BY ordem)', 'sum(elegiveis) OVER (ORDER BY ordem)')} AS taxa_aprovacao_acum,
       CAST(sum(exposicao) OVER (ORDER BY ordem) AS DECIMAL(38, 2)) AS exposicao_acum
FROM o
"""


_APPROVED_WITH_LIMIT = f"""
SELECT classe_profissional, faixa_renda, limite_credito_aprovado, CAST(sum(w) AS BIGINT) AS aprovadas
FROM ({_WEIGHTED_DAILY})
WHERE resultado = 'APPROVED' AND limite_credito_aprovado IS NOT NULL
GROUP BY 1, 2, 3
"""

_LIMIT_CUMULATIVE = f"""
SELECT *,
       sum(aprovadas) OVER (PARTITION BY classe_profissional, faixa_renda ORDER BY limite_credito_aprovado) AS acumulado,
       sum(aprovadas) OVER (PARTITION BY classe_profissional, faixa_renda) AS total
FROM ({_APPROVED_WITH_LIMIT})
"""

# Limit curve per profile: approvals at each limit and their cumulative share.
LIMIT_CURVE_SQL = f"""
SELECT classe_profissional, faixa_renda, limite_credito_aprovado, aprovadas, acumulado / total AS participacao_acumulada
FROM ({_LIMIT_CUMULATIVE})
"""

# Weighted quartiles (no interpolation), minimum and maximum of the approved limit per profile.
LIMIT_QUARTILES_SQL = f"""
SELECT classe_profissional, faixa_renda,
       min(limite_credito_aprovado) AS minimo,
       min(limite_credito_aprovado) FILTER (WHERE acumulado >= 0.25 * total) AS p25,
       min(limite_credito_aprovado) FILTER (WHERE acumulado >= 0.5 * total) AS p50,
       min(limite_credito_aprovado) FILTER (WHERE acumulado >= 0.75 * total) AS p75,
       max(limite_credito_aprovado) AS maximo
FROM ({_LIMIT_CUMULATIVE})
GROUP BY 1, 2
"""


def _grain_measures(grain: str, daily: str) -> str:
    return f"""
SELECT '{grain}' AS grao, CAST(sum(w) AS BIGINT) AS submetidas,
       CAST(sum(CASE WHEN resultado <> 'ABANDONED' THEN w ELSE 0 END) AS BIGINT) AS criadas,
       CAST({_ELIGIBLE} AS BIGINT) AS elegiveis, CAST({_APPROVED} AS BIGINT) AS aprovadas,
       CAST(COALESCE(sum(CASE WHEN resultado = 'APPROVED' AND limite_credito_aprovado IS NOT NULL
                              THEN limite_credito_aprovado * w END), 0) AS DECIMAL(38, 2)) AS exposicao,
       CASE WHEN sum(CASE WHEN resultado = 'APPROVED' AND limite_credito_aprovado IS NOT NULL THEN w ELSE 0 END) = 0
            THEN NULL
            ELSE CAST(sum(CASE WHEN resultado = 'APPROVED' AND limite_credito_aprovado IS NOT NULL
                               THEN limite_credito_aprovado * w END) AS DOUBLE)
                 / sum(CASE WHEN resultado = 'APPROVED' AND limite_credito_aprovado IS NOT NULL THEN w ELSE 0 END)
       END AS limite_medio
FROM (SELECT *, {_outcome('status_codigo')} AS resultado, quantidade_propostas AS w FROM ({daily}))
"""


# Headline measures at the load's distinct grain and at one row per proposal.
GRAIN_COMPARISON_METRICS_SQL = (
    _grain_measures("distinct", DAILY_PROPOSAL_COUNT_SQL)
    + "UNION ALL"
    + _grain_measures("proposal", _daily(PROPOSAL_GRAIN_STAGING_SQL))
)

# Per issue day: filtered proposals, joined rows and staging rows.
DISTINCT_GRAIN_UNDERCOUNT_SQL = f"""
WITH p AS (SELECT data_emissao, count(*) AS propostas FROM ({PARTNER_PERIOD_FILTER_SQL}) GROUP BY 1),
     j AS (SELECT data_emissao, count(*) AS linhas_juntadas FROM ({ENRICHED_PROPOSAL_ROWS_SQL}) GROUP BY 1),
     s AS (SELECT data_emissao, count(*) AS linhas_staging FROM ({CLASSIFIED_EXTRACT_SQL}) GROUP BY 1)
SELECT p.data_emissao, CAST(p.propostas AS BIGINT) AS propostas,
       CAST(COALESCE(j.linhas_juntadas, 0) AS BIGINT) AS linhas_juntadas,
       CAST(COALESCE(s.linhas_staging, 0) AS BIGINT) AS linhas_staging,
       CAST(p.propostas - COALESCE(s.linhas_staging, 0) AS BIGINT) AS diferenca
FROM p LEFT JOIN j ON j.data_emissao = p.data_emissao LEFT JOIN s ON s.data_emissao = p.data_emissao
"""


def _in_period(sql: str, start: str, end: str) -> str:
    """Rows of ``sql`` dated in start..end; every step above keeps ``data_emissao``, so this equals loading the period."""
    return f"SELECT * FROM ({sql}) WHERE data_emissao BETWEEN DATE '{start}' AND DATE '{end}'"


# The daily load for run date 2025-01-01 reloads December 2024.
DAILY_PERIOD_LOAD_SQL = _in_period(DAILY_PROPOSAL_COUNT_SQL, "2024-12-01", "2024-12-31")

# Staging rows of December 2024 after its period load.
STAGING_PERIOD_LOAD_SQL = _in_period(CLASSIFIED_EXTRACT_SQL, "2024-12-01", "2024-12-31")

# Daily rows of December 2024 rebuilt from stored staging.
DAILY_AGGREGATE_REFRESH_SQL = _in_period(DAILY_PROPOSAL_COUNT_SQL, "2024-12-01", "2024-12-31")

# The whole history loaded month by month equals the daily table over the history.
HISTORY_BACKFILL_SQL = DAILY_PROPOSAL_COUNT_SQL

# Load period of every run date.
REFERENCE_PERIOD_SQL = """
SELECT data_execucao,
       CAST(date_trunc('month', data_execucao - INTERVAL 1 DAY) AS DATE) AS periodo_inicio,
       CAST(data_execucao - INTERVAL 1 DAY AS DATE) AS periodo_fim
FROM (SELECT DISTINCT data_execucao FROM execucao_carga)
"""

_RUN_DATES = """
SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2023-01-02', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
"""

# Monthly health of the daily load from its run ledger.
LEDGER_RUN_SUMMARY_SQL = f"""
WITH missing AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS mes, count(*) AS n
  FROM ({_RUN_DATES})
  WHERE d NOT IN (SELECT data_execucao FROM execucao_carga WHERE codigo_saida = 0)
  GROUP BY 1
)
SELECT l.mes, l.execucoes, l.sucessos, l.falhas, l.interrompidas,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS dias_sem_sucesso, l.duracao_media_s
FROM (
  SELECT CAST(date_trunc('month', data_execucao) AS DATE) AS mes,
         CAST(count(*) AS BIGINT) AS execucoes,
         CAST(count(*) FILTER (WHERE codigo_saida = 0) AS BIGINT) AS sucessos,
         CAST(count(*) FILTER (WHERE codigo_saida = 1) AS BIGINT) AS falhas,
         CAST(count(*) FILTER (WHERE codigo_saida IS NULL) AS BIGINT) AS interrompidas,
         avg(epoch(finalizado_em) - epoch(iniciado_em)) AS duracao_media_s
  FROM execucao_carga
  GROUP BY 1
) l LEFT JOIN missing m ON m.mes = l.mes
"""

# Periods still to load: run dates not covered by a later success of the same period start.
PENDING_LOAD_PERIODS_SQL = f"""
WITH runs AS (
  SELECT d, CAST(date_trunc('month', d - INTERVAL 1 DAY) AS DATE) AS periodo_inicio,
         CAST(d - INTERVAL 1 DAY AS DATE) AS periodo_fim
  FROM ({_RUN_DATES})
), successes AS (
  SELECT DISTINCT data_execucao AS e, CAST(date_trunc('month', data_execucao - INTERVAL 1 DAY) AS DATE) AS inicio
  FROM execucao_carga WHERE codigo_saida = 0
)
SELECT periodo_inicio, max(periodo_fim) AS periodo_fim, CAST(count(*) AS BIGINT) AS datas_pendentes
FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM successes s WHERE s.inicio = r.periodo_inicio AND s.e >= r.d)
GROUP BY 1
"""


def _monthly_count(sql: str, name: str) -> str:
    return f"SELECT CAST(date_trunc('month', data_emissao) AS DATE) AS m, count(*) AS {name} FROM ({sql}) GROUP BY 1"


# Row counts of each monthly load at its four stages.
LOAD_ROW_COUNTS_SQL = f"""
WITH months AS (
  SELECT CAST(m AS DATE) AS m FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
), f AS ({_monthly_count(PARTNER_PERIOD_FILTER_SQL, 'n')}),
   j AS ({_monthly_count(ENRICHED_PROPOSAL_ROWS_SQL, 'n')}),
   s AS ({_monthly_count(CLASSIFIED_EXTRACT_SQL, 'n')}),
   d AS ({_monthly_count(DAILY_PROPOSAL_COUNT_SQL, 'n')})
SELECT months.m AS periodo_inicio, CAST(months.m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS periodo_fim,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS linhas_filtradas, CAST(COALESCE(j.n, 0) AS BIGINT) AS linhas_juntadas,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS linhas_staging, CAST(COALESCE(d.n, 0) AS BIGINT) AS linhas_diario
FROM months
LEFT JOIN f ON f.m = months.m LEFT JOIN j ON j.m = months.m
LEFT JOIN s ON s.m = months.m LEFT JOIN d ON d.m = months.m
"""


# A load stopped between its two writes and retried ends as a clean December load.
LOAD_FAILURE_RETRY_SQL = DAILY_PERIOD_LOAD_SQL

# Per issue day, staging rows against the daily table's summed counts after the backfill.
LOAD_RECONCILIATION_SQL = f"""
WITH s AS (SELECT data_emissao, count(*) AS n FROM ({CLASSIFIED_EXTRACT_SQL}) GROUP BY 1),
     d AS (SELECT data_emissao, sum(quantidade_propostas) AS n FROM ({DAILY_PROPOSAL_COUNT_SQL}) GROUP BY 1)
SELECT COALESCE(s.data_emissao, d.data_emissao) AS data_emissao,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS linhas_staging, CAST(COALESCE(d.n, 0) AS BIGINT) AS soma_diario,
       COALESCE(s.n, 0) = COALESCE(d.n, 0) AS iguais
FROM s FULL OUTER JOIN d ON s.data_emissao = d.data_emissao
"""

# Each pending period loaded: its staging and daily row counts.
LEDGER_CATCH_UP_LOAD_SQL = f"""
WITH p AS ({PENDING_LOAD_PERIODS_SQL})
SELECT p.periodo_inicio, p.periodo_fim,
       CAST((SELECT count(*) FROM ({CLASSIFIED_EXTRACT_SQL}) s
             WHERE s.data_emissao BETWEEN p.periodo_inicio AND p.periodo_fim) AS BIGINT) AS linhas_staging,
       CAST((SELECT count(*) FROM ({DAILY_PROPOSAL_COUNT_SQL}) d
             WHERE d.data_emissao BETWEEN p.periodo_inicio AND p.periodo_fim) AS BIGINT) AS linhas_diario
FROM p
"""

# After the backfill, only 2024-12-01 is reloaded from the upserted proposals.
MONTH_RELOAD_AFTER_CHANGES_SQL = f"""
SELECT * FROM ({UPSERTED_DAILY_COUNT_SQL}) WHERE data_emissao = DATE '2024-12-01'
UNION ALL
SELECT * FROM ({DAILY_PROPOSAL_COUNT_SQL}) WHERE data_emissao <> DATE '2024-12-01'
"""


# Daily counts at proposal grain.
PROPOSAL_GRAIN_DAILY_SQL = _daily(PROPOSAL_GRAIN_STAGING_SQL)


# Per partner and month, the stores that start, keep, resume or stop originating.
STORE_ACTIVITY_CHURN_SQL = f"""
WITH sm AS (
  SELECT id_agente_originador, id_lojista, CAST(date_trunc('month', data_emissao) AS DATE) AS mes, sum(w) AS propostas
  FROM ({_WEIGHTED_DAILY})
  WHERE id_lojista IS NOT NULL AND data_emissao IS NOT NULL
  GROUP BY ALL
), f AS (
  SELECT *,
         lag(mes) OVER (PARTITION BY id_agente_originador, id_lojista ORDER BY mes) AS anterior,
         lead(mes) OVER (PARTITION BY id_agente_originador, id_lojista ORDER BY mes) AS seguinte
  FROM sm
), act AS (
  SELECT id_agente_originador, mes, count(*) AS lojas_ativas,
         sum(CASE WHEN anterior IS NULL THEN 1 ELSE 0 END) AS lojas_novas,
         sum(CASE WHEN anterior = CAST(mes - INTERVAL 1 MONTH AS DATE) THEN 1 ELSE 0 END) AS lojas_continuas,
         sum(CASE WHEN anterior < CAST(mes - INTERVAL 1 MONTH AS DATE) THEN 1 ELSE 0 END) AS lojas_retomadas,
         sum(propostas) AS propostas,
         sum(CASE WHEN anterior IS NULL THEN propostas ELSE 0 END) AS propostas_lojas_novas
  FROM f GROUP BY 1, 2
), lap AS (
  SELECT id_agente_originador, CAST(mes + INTERVAL 1 MONTH AS DATE) AS mes, count(*) AS lojas_encerradas
  FROM f
  WHERE seguinte IS NULL OR seguinte <> CAST(mes + INTERVAL 1 MONTH AS DATE)
  GROUP BY 1, 2
)
SELECT coalesce(a.id_agente_originador, l.id_agente_originador) AS id_agente_originador,
       coalesce(a.mes, l.mes) AS mes,
       CAST(coalesce(a.lojas_ativas, 0) AS BIGINT) AS lojas_ativas,
       CAST(coalesce(a.lojas_novas, 0) AS BIGINT) AS lojas_novas,
       CAST(coalesce(a.lojas_continuas, 0) AS BIGINT) AS lojas_continuas,
       CAST(coalesce(a.lojas_retomadas, 0) AS BIGINT) AS lojas_retomadas,
       CAST(coalesce(l.lojas_encerradas, 0) AS BIGINT) AS lojas_encerradas,
       CAST(coalesce(a.propostas, 0) AS BIGINT) AS propostas,
       CAST(coalesce(a.propostas_lojas_novas, 0) AS BIGINT) AS propostas_lojas_novas
FROM act a
FULL JOIN lap l ON a.id_agente_originador IS NOT DISTINCT FROM l.id_agente_originador AND a.mes = l.mes
WHERE coalesce(a.mes, l.mes) IN (SELECT DISTINCT mes FROM sm)
"""


# Reports whose result the SQL above states, by report name.
# Every state of every proposal: its snapshot row, then its versions by source time and id.
PROPOSAL_STATES_SQL = f"""
SELECT *, row_number() OVER w AS ordem, lead(atualizado_em) OVER w AS valido_ate,
       lead(versao_id) OVER w IS NULL AS atual
FROM (
  SELECT *, NULL AS versao_id, NULL::TIMESTAMP AS atualizado_em FROM proposta_credito
  UNION ALL BY NAME
  SELECT * EXCLUDE (recebido_em) FROM ({FEED_VERSION_DEDUP_SQL})
)
WINDOW w AS (PARTITION BY proposta_id ORDER BY versao_id IS NOT NULL, atualizado_em NULLS FIRST, versao_id)
"""

_PARTNERS_IN = "id_agente_originador IN ('PARCEIRO_REGIAO_NORTE', 'PARCEIRO_REGIAO_SUL', 'PARCEIRO_CARTAO')"
_PENDING = "coalesce(codigo_status IN ('ANA', 'PEN'), false)"

# Each day's waiting proposals, found day by day and compared with those of the day before.
OPEN_PROPOSAL_BACKLOG_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(range(DATE '2022-12-31', DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS dia
), held AS (
  SELECT proposta_id, nome_fase_analise AS fase, data_emissao,
         coalesce(CAST(atualizado_em AS DATE), DATE '0001-01-01') AS de,
         CASE WHEN atual THEN DATE '9999-01-01' ELSE coalesce(CAST(valido_ate AS DATE), DATE '0001-01-01') END AS ate
  FROM ({PROPOSAL_STATES_SQL}) h
  LEFT JOIN status_proposta s ON s.id = h.status_id
  LEFT JOIN fase_analise_proposta f ON f.id = h.fase_atual_id
  WHERE {_PENDING} AND {_PARTNERS_IN}
), waiting AS (
  SELECT dia, proposta_id, fase FROM days JOIN held ON dia >= de AND dia < ate AND dia >= data_emissao
), both_days AS (
  SELECT dia, fase, proposta_id, true AS now, false AS before FROM waiting
  UNION ALL
  SELECT dia + 1, fase, proposta_id, false, true FROM waiting
), one AS (
  SELECT dia, fase, proposta_id, bool_or(now) AS now, bool_or(before) AS before
  FROM both_days GROUP BY ALL
)
SELECT dia, fase AS nome_fase_analise, count(*) FILTER (now) AS abertas,
       count(*) FILTER (now AND NOT before) AS entradas, count(*) FILTER (before AND NOT now) AS saidas
FROM one WHERE dia BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY ALL
"""

# Waiting times of all proposals, then the share left after each day with a decision.
TIME_TO_DECISION_SQL = f"""
WITH seen AS (
  SELECT h.*, codigo_status, {_PENDING} AS pending
  FROM ({PROPOSAL_STATES_SQL}) h LEFT JOIN status_proposta s ON s.id = h.status_id
  WHERE atualizado_em IS NULL OR atualizado_em < TIMESTAMP '2025-01-01'
), one AS (
  SELECT *, row_number() OVER (PARTITION BY proposta_id ORDER BY pending, CASE WHEN pending THEN -ordem ELSE ordem END) AS rn
  FROM seen
), spans AS (
  SELECT id_agente_originador, coalesce(codigo_status IN ('APR', 'REC'), false) AS decided,
         CASE WHEN pending THEN DATE '2024-12-31' ELSE CAST(atualizado_em AS DATE) END - data_emissao AS dias
  FROM one
  WHERE rn = 1 AND {_PARTNERS_IN} AND data_emissao BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), steps AS (
  SELECT id_agente_originador, dias, count(*) FILTER (decided) AS decididas
  FROM spans WHERE dias >= 0 GROUP BY ALL HAVING decididas > 0
), risk AS (
  SELECT s.id_agente_originador, s.dias, any_value(s.decididas) AS decididas, count(*) AS em_risco
  FROM steps s JOIN spans p ON p.id_agente_originador = s.id_agente_originador AND p.dias >= s.dias
  GROUP BY ALL
)
SELECT a.id_agente_originador, CAST(a.dias AS INTEGER) AS dias, any_value(a.em_risco) AS em_risco,
       any_value(a.decididas) AS decididas, product(1 - b.decididas / b.em_risco) AS em_aberto
FROM risk a JOIN risk b ON a.id_agente_originador = b.id_agente_originador AND b.dias <= a.dias
GROUP BY ALL
"""


REPORT_SQL = {
    "open_proposal_backlog": OPEN_PROPOSAL_BACKLOG_SQL,
    "time_to_decision": TIME_TO_DECISION_SQL,
    "partner_period_filter": PARTNER_PERIOD_FILTER_SQL,
    "enriched_proposal_rows": ENRICHED_PROPOSAL_ROWS_SQL,
    "star_extract": STAR_EXTRACT_SQL,
    "classified_extract": CLASSIFIED_EXTRACT_SQL,
    "occupation_class": OCCUPATION_CLASS_SQL,
    "income_parse": INCOME_PARSE_SQL,
    "income_band": INCOME_BAND_SQL,
    "outcome_classification": OUTCOME_CLASSIFICATION_SQL,
    "refusal_normalisation": REFUSAL_NORMALISATION_SQL,
    "daily_proposal_count": DAILY_PROPOSAL_COUNT_SQL,
    "origination_overview": ORIGINATION_OVERVIEW_SQL,
    "approval_rate": APPROVAL_RATE_SQL,
    "conversion_funnel": CONVERSION_FUNNEL_SQL,
    "refusal_mix": REFUSAL_MIX_SQL,
    "refusal_ranking": REFUSAL_RANKING_SQL,
    "credit_exposure": CREDIT_EXPOSURE_SQL,
    "feed_version_dedup": FEED_VERSION_DEDUP_SQL,
    "change_feed_upsert": CHANGE_FEED_UPSERT_SQL,
    "proposal_grain_staging": PROPOSAL_GRAIN_STAGING_SQL,
    "channel_performance": CHANNEL_PERFORMANCE_SQL,
    "store_performance": STORE_PERFORMANCE_SQL,
    "partner_performance": PARTNER_PERFORMANCE_SQL,
    "store_month_topk": STORE_MONTH_TOPK_SQL,
    "satellite_fanout_report": SATELLITE_FANOUT_REPORT_SQL,
    "upserted_daily_count": UPSERTED_DAILY_COUNT_SQL,
    "status_transitions": STATUS_TRANSITIONS_SQL,
    "late_change_report": LATE_CHANGE_REPORT_SQL,
    "refusal_group_trend": REFUSAL_GROUP_TREND_SQL,
    "exposure_monthly_trend": EXPOSURE_MONTHLY_TREND_SQL,
    "partner_vintage_funnel": PARTNER_VINTAGE_FUNNEL_SQL,
    "profile_approval_crosstab": PROFILE_APPROVAL_CROSSTAB_SQL,
    "income_band_mix_monthly": INCOME_BAND_MIX_MONTHLY_SQL,
    "vintage_score_approval": VINTAGE_SCORE_APPROVAL_SQL,
    "refusal_group_by_profile": REFUSAL_GROUP_BY_PROFILE_SQL,
    "monthly_comparison": MONTHLY_COMPARISON_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "phase_breakdown": PHASE_BREAKDOWN_SQL,
    "decision_engine_indicators": DECISION_ENGINE_INDICATORS_SQL,
    "profile_distribution": PROFILE_DISTRIBUTION_SQL,
    "exposure_by_profile": EXPOSURE_BY_PROFILE_SQL,
    "score_cutoff_table": SCORE_CUTOFF_TABLE_SQL,
    "limit_curve": LIMIT_CURVE_SQL,
    "limit_quartiles": LIMIT_QUARTILES_SQL,
    "grain_comparison_metrics": GRAIN_COMPARISON_METRICS_SQL,
    "distinct_grain_undercount": DISTINCT_GRAIN_UNDERCOUNT_SQL,
    "daily_period_load": DAILY_PERIOD_LOAD_SQL,
    "staging_period_load": STAGING_PERIOD_LOAD_SQL,
    "daily_aggregate_refresh": DAILY_AGGREGATE_REFRESH_SQL,
    "history_backfill": HISTORY_BACKFILL_SQL,
    "reference_period": REFERENCE_PERIOD_SQL,
    "ledger_run_summary": LEDGER_RUN_SUMMARY_SQL,
    "pending_load_periods": PENDING_LOAD_PERIODS_SQL,
    "load_row_counts": LOAD_ROW_COUNTS_SQL,
    "load_failure_retry": LOAD_FAILURE_RETRY_SQL,
    "load_reconciliation": LOAD_RECONCILIATION_SQL,
    "ledger_catch_up_load": LEDGER_CATCH_UP_LOAD_SQL,
    "month_reload_after_changes": MONTH_RELOAD_AFTER_CHANGES_SQL,
    "proposal_grain_daily": PROPOSAL_GRAIN_DAILY_SQL,
    "store_activity_churn": STORE_ACTIVITY_CHURN_SQL,
}
