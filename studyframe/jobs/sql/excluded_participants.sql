SELECT pid, count(*) AS entries,
       coalesce(list_sort(list_distinct(list(reason) FILTER (WHERE reason IS NOT NULL))), []::VARCHAR[]) AS reasons
FROM exclusion_list GROUP BY pid HAVING bool_or(exclude = 1)
