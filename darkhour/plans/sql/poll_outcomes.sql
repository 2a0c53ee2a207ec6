-- uses: judged_polls
SELECT poll_id, utility_id, outcome, reason FROM judged_polls
