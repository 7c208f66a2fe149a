-- uses: feeds
SELECT this.repo_id, this.tag, this.published_at,
       CASE WHEN this.number IS NULL THEN 'other'
            WHEN NOT this.is_final THEN 'prerelease'
            WHEN earlier.tag IS NULL THEN 'first'
            WHEN this.number <= earlier.number THEN 'backport'
            WHEN this.number[1] != earlier.number[1] THEN 'major'
            WHEN coalesce(this.number[2], 0) != coalesce(earlier.number[2], 0) THEN 'minor'
            ELSE 'patch' END AS bump,
       earlier.tag AS previous_tag
FROM dated_releases AS this
LEFT JOIN dated_releases AS earlier
    ON earlier.repo_id = if(this.is_final, this.repo_id, NULL)
    AND earlier.release_pos < this.release_pos AND earlier.is_final
QUALIFY row_number() OVER (
    PARTITION BY this.repo_id, this.tag ORDER BY earlier.number DESC, earlier.release_pos) = 1
