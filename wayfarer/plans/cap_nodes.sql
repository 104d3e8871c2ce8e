-- The first 1000 current named nodes in node_id order.
WITH current AS (
  SELECT * FROM osm_nodes
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY version DESC, try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') DESC NULLS LAST,
    changeset DESC NULLS LAST, uid DESC NULLS LAST, user_name DESC NULLS LAST, lat DESC, lon DESC, tags DESC NULLS LAST) = 1
),
named AS (
  SELECT *, list_filter(tags, lambda t: t.k = 'name')[-1].v AS name FROM current WHERE coalesce(list_filter(tags, lambda t: t.k = 'name')[-1].v, '') <> ''
)
SELECT (row_number() OVER (ORDER BY node_id))::INTEGER AS rank, node_id, name
FROM named ORDER BY node_id LIMIT 1000
