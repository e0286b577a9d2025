-- The enclosing statement defines rules_kept, with a boolean column for each rule.
SELECT rule, counts.*
FROM (
    SELECT {'checked': count(COLUMNS(*)), 'violations': count(nullif(COLUMNS(*), true))}
    FROM rules_kept
)
UNPIVOT (counts FOR rule IN (COLUMNS(*)))
