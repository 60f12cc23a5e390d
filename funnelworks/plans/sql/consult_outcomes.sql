SELECT reached, sub_qual + unsub_qual AS qualified, sub_disq + unsub_disq AS disqualified, * EXCLUDE (reached)
FROM (
    SELECT count(*) AS reached,
           count(*) FILTER (active AND verdict = 'qual') AS sub_qual,
           count(*) FILTER (active AND verdict = 'disq') AS sub_disq,
           count(*) FILTER (active AND verdict = 'none') AS sub_none,
           count(*) FILTER (NOT active AND verdict = 'qual') AS unsub_qual,
           count(*) FILTER (NOT active AND verdict = 'disq') AS unsub_disq,
           count(*) FILTER (NOT active AND verdict = 'none') AS unsub_none
    FROM ${consult_verdicts}
)
