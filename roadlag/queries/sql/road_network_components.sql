WITH RECURSIVE points AS (${road_points}), links AS (
    SELECT DISTINCT a.way_id, b.way_id AS other FROM points a JOIN points b USING (lon, lat)
), labels(way_id, component_id) USING KEY (way_id) AS (
    SELECT DISTINCT way_id, way_id FROM roads
    UNION ALL
    SELECT other, min(changed.component_id)
    FROM labels changed
    JOIN links USING (way_id)
    JOIN recurring.labels known ON known.way_id = other AND changed.component_id < known.component_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
