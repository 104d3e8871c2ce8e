-- Node rows inside the extract's clip box, edges included.
SELECT node_id, version, lat, lon FROM osm_nodes
WHERE lon BETWEEN -12.666450 AND 34.225994 AND lat BETWEEN 33.120960 AND 72.253800
