WITH states AS (
    SELECT *, if(starts_with(state_name, 'м. '), state_name[4:], left(state_name, -4) || '.') AS region
    FROM region_tree
    WHERE state_id NOT IN ('0', '9999')
), children AS (
    SELECT entry_no, region, unnest(districts) AS district FROM states
), claims AS (
    SELECT state_id AS area_id, region, entry_no, false AS overrides FROM states
    UNION ALL SELECT district.area_id, region, entry_no, false FROM children
    UNION ALL SELECT unnest(district.communities).area_id, region, entry_no, false FROM children
    UNION ALL SELECT '564', region, entry_no, true FROM states WHERE state_id = '12'
    UNION ALL SELECT '1293', region, entry_no, true FROM states WHERE state_id = '22'
), owners AS (
    SELECT * FROM claims
    WHERE area_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY overrides DESC, entry_no DESC) = 1
)
SELECT area_id, region_id, region FROM owners JOIN regions USING (region)
