-- uses: feeds
WITH paragraphs AS (
    SELECT repo_id, tag,
           string_agg(
               '<li><p>' || bullet.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
               || '</p></li>', '' ORDER BY line_pos) AS notes
    FROM changelog_lines
    GROUP BY repo_id, tag
)
SELECT repo_id, date_trunc('month', published_at)::DATE AS release_month, count(*) AS releases,
       '<html><body><h1>'
       || replace(replace(replace(repo_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
       || ' - Release Notes</h1><ul>'
       || string_agg(
              '<li><b>' || replace(replace(replace(tag, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
              || '</b><ul>' || coalesce(notes, '<li><p>Bug fixes</p></li>') || '</ul></li>',
              '' ORDER BY release_pos DESC)
       || '</ul></body></html>' AS html
FROM dated_releases
JOIN repos USING (repo_id)
LEFT JOIN paragraphs USING (repo_id, tag)
GROUP BY repo_id, repo_name, release_month
