WITH c AS (SELECT DISTINCT * FROM llm_calls),
z AS (
  SELECT *,
    coalesce(nullif(usage.usage_metadata.input_tokens, 0), nullif(usage.response_metadata.prompt_token_count, 0)) AS i0,
    coalesce(nullif(usage.usage_metadata.input_token_details.cache_read, 0), nullif(usage.response_metadata.cached_content_token_count, 0), 0) AS c0,
    coalesce(nullif(usage.usage_metadata.output_tokens, 0), nullif(usage.response_metadata.candidates_token_count, 0)) AS o0,
    coalesce(nullif(usage.usage_metadata.output_token_details.reasoning, 0), nullif(usage.response_metadata.thoughts_token_count, 0), 0) AS t0
  FROM c),
z2 AS (SELECT *, CASE WHEN t0 > 0 AND o0 IS NOT NULL AND o0 >= t0 THEN o0 - t0 ELSE o0 END AS o1 FROM z),
k AS (
  SELECT *, coalesce(i0, 0) = 0 AND coalesce(o1, 0) = 0 AS estimated FROM z2),
tok AS (
  SELECT *,
    (CASE WHEN estimated THEN length(prompt) // 4 ELSE coalesce(i0, 0) END)::BIGINT AS input_tokens,
    (CASE WHEN estimated THEN 0 ELSE c0 END)::BIGINT AS cached_tokens,
    (CASE WHEN estimated THEN length(response) // 4 ELSE coalesce(o1, 0) END)::BIGINT AS output_tokens,
    (CASE WHEN estimated THEN 0 ELSE t0 END)::BIGINT AS thinking_tokens
  FROM k),
pr AS (
  SELECT tok.*, coalesce(
      (SELECT arg_min(model_pattern, match_order) FROM price_list pl WHERE pl.match_order IS NOT NULL AND contains(tok.model, pl.model_pattern)),
      'default') AS matched_pattern
  FROM tok),
cost AS (
  SELECT pr.*, pr.input_tokens + pr.cached_tokens + pr.output_tokens + pr.thinking_tokens AS total_tokens,
    round(CASE WHEN cached THEN 0 ELSE pr.input_tokens / 1000.0 * pl.input_per_1k + pr.output_tokens / 1000.0 * pl.output_per_1k END, 6) AS est_cost_usd
  FROM pr JOIN price_list pl ON pl.model_pattern = pr.matched_pattern)
SELECT run_id, model, count(*) AS calls, count(*) FILTER (WHERE NOT cached) AS api_calls, count(*) FILTER (WHERE cached) AS cache_hits,
  sum(input_tokens) AS input_tokens, sum(cached_tokens) AS cached_tokens, sum(output_tokens) AS output_tokens,
  sum(thinking_tokens) AS thinking_tokens, sum(total_tokens) AS total_tokens, round(sum(est_cost_usd), 6) AS est_cost_usd
FROM cost GROUP BY run_id, model
