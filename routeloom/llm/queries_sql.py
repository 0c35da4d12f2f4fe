"""Simple DuckDB reference queries that produce the expected test results for some of the corpus jobs."""

# DuckDB has no CRC-32 function, so compute it bit by bit per distinct word. 3988292384 is the reversed polynomial.
IMPORTANCE_SAMPLE = r"""
WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark
), words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM texts
), spelled AS (
    SELECT DISTINCT word, encode(word)::BIT AS bits FROM words
), buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || [get_bit(bits, xor(place, 7)::INT)::BIGINT FOR place IN range(bit_length(bits))],
        lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384)
    )) % 10000 AS bucket
    FROM spelled
), counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
    FROM words JOIN buckets USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weighed AS (
    SELECT doc_id, count(word) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296 AS uniform
    FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN buckets USING (word) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), scored AS (
    SELECT *, weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score, n_features >= 20 AS is_eligible FROM weighed
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY is_eligible DESC, score DESC, doc_id) AS place FROM scored
)
SELECT doc_id, n_features, weight, score,
    CASE WHEN place <= 10 * count_if(is_eligible) OVER () // 100 THEN place END AS rank, n_features AS n_words
FROM ordered
"""

FILL_IN_MIDDLE_DIGESTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || substr(sha256('7:' || doc_id), 8 * place + 1, 8))::BIGINT FOR place IN range(4)] AS draws
    FROM documents
), cuts AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM texts
), pieces AS (
    SELECT *, coalesce(array_to_string(lines[:low], ''), '') AS prefix,
        coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(lines[high + 1:], ''), '') AS suffix
    FROM cuts
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM pieces
"""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.weights, candidate.weights)]), 0) AS score
    FROM vectors query JOIN vectors candidate ON query.vec_id % 50 = 0 AND candidate.vec_id <> query.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id,
    score::BIGINT AS score
FROM scores QUALIFY rank <= 5
"""
