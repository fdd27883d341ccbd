SELECT DISTINCT region_id, neighbor_id FROM region_links
WHERE region_id IN (SELECT region_id FROM regions) AND neighbor_id IN (SELECT region_id FROM regions)
