SELECT place_id,
       ('0x' || left(md5('42|date|' || place_id), 8))::BIGINT / 4294967296e0 AS draw,
       DATE '2016-01-01' + floor(1000 * draw)::INTEGER % 365 AS drawn_day,
       DATE '2016-01-01' + floor(366 * draw)::INTEGER AS uniform_day
FROM places
