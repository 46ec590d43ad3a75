-- uses: signal_overlaps
WITH RECURSIVE reached AS (
    SELECT id AS origin, id AS branch FROM ids
    UNION
    SELECT origin, other FROM reached JOIN signal_overlaps USING (branch)
    WHERE same_signal AND 10 * both_days >= 9 * either_days
)
SELECT origin AS branch, min(reached.branch) AS family, count(*) AS family_size FROM reached GROUP BY origin
