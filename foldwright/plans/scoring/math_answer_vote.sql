WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'math'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
attempts AS (
    SELECT item_id, model_name, target_name, lower(pred_text) AS t,
        [
            regexp_extract(t, '(?:answer|solution|result)(?:\s+is)?(?:\s*:)?\s*(\d+)', 1),
            regexp_extract(t, '(?:equals?|=)\s*(\d+)', 1),
            regexp_extract(t, '(?:therefore|thus|hence),?\s*(?:the answer is)?\s*(\d+)', 1),
            regexp_extract(t, '\b(\d+)\s*is the (?:answer|solution)', 1),
            regexp_extract(t, 'final answer:\s*(\d+)', 1),
            regexp_extract(t, '\\boxed\{(\d+)\}', 1),
            regexp_extract(t, '\$(\d+)\$', 1)
        ] || list_reverse(regexp_extract_all(t, '\b\d+\b')) AS numbers,
        list_filter(numbers, lambda n: try_cast(n AS DOUBLE) <= 99999)[1]::INT AS answer
    FROM latest
),
tallied AS (SELECT *, count(answer) OVER (PARTITION BY item_id, answer) AS votes FROM attempts)
SELECT item_id, coalesce(first(answer ORDER BY votes DESC, model_name, target_name), 0) AS answer,
    count(*)::INT AS n_solutions, count(tallied.answer)::INT AS n_answered, max(votes)::INT AS n_votes
FROM tallied
GROUP BY 1
