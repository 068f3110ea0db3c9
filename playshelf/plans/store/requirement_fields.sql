-- uses: requirement_lines, visible_texts
WITH found AS (
    SELECT
        appid,
        platform,
        tier,
        label,
        arg_min(trim(regexp_extract(visible, label || '[ *]*:(.*)', 1), ' '), place)
            FILTER (regexp_matches(visible, label || '[ *]*:')) AS stated
    FROM requirement_lines
    LEFT JOIN visible_texts USING (markup),
        unnest(['OS', 'Processor', 'Memory', 'Graphics', 'Storage']) AS labels(label)
    GROUP BY ALL
)
SELECT
    appid,
    platform,
    tier,
    coalesce(max(stated) FILTER (label = 'OS'), '') AS os,
    coalesce(max(stated) FILTER (label = 'Processor'), '') AS processor,
    coalesce(max(stated) FILTER (label = 'Memory'), '') AS memory,
    coalesce(max(stated) FILTER (label = 'Graphics'), '') AS graphics,
    coalesce(max(stated) FILTER (label = 'Storage'), '') AS storage
FROM found
GROUP BY ALL
