WITH RECURSIVE links AS $station_neighbours,
edges AS (SELECT station AS a, neighbour AS b FROM links UNION SELECT neighbour, station FROM links),
reached(station, member) AS (
    SELECT station, station FROM links
    UNION
    SELECT station, b FROM reached JOIN edges ON a = member
)
SELECT station, min(member) AS region_name, count(member) AS region_size FROM reached GROUP BY station
