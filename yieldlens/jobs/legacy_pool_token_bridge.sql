-- Distinct (pool, token) pairs parsed from the legacy text lists.
SELECT DISTINCT pool_id, rew_token_addr FROM (
  SELECT pool_id, unnest(string_split(regexp_replace(rewardtokens, '[\[\]" ]', '', 'g'), ',')) AS rew_token_addr
  FROM staged_pools WHERE rewardtokens IS NOT NULL AND rewardtokens NOT IN ('None', '[]'))
WHERE rew_token_addr <> '' AND rew_token_addr <> 'None'
