-- Node rows with a non-empty last name tag, name promoted to a column.
SELECT node_id, version, list_filter(tags, lambda t: t.k = 'name')[-1].v AS name, lat, lon, len(tags)::INTEGER AS n_tags
FROM osm_nodes WHERE coalesce(list_filter(tags, lambda t: t.k = 'name')[-1].v, '') <> ''
