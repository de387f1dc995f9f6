WITH c AS (SELECT DISTINCT * FROM llm_calls),
k AS (SELECT call_id, called_at, sha256(concat(coalesce(model, ''), chr(0), prompt)) AS cache_key FROM c),
f AS (SELECT cache_key, arg_min(call_id, (called_at, call_id)) AS first_call_id FROM k GROUP BY cache_key)
SELECT call_id, k.cache_key, first_call_id, call_id <> first_call_id AS repeat FROM k JOIN f USING (cache_key)
