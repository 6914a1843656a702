WITH states AS (
    SELECT DISTINCT order_id, updated_at, update_id, is_deleted,
           if(is_deleted, NULL, lower(trim(order_status, $white_space))) AS status
    FROM order_updates
), starts AS (
    FROM states
    WINDOW updates AS (PARTITION BY order_id ORDER BY updated_at, update_id)
    QUALIFY lag(is_deleted) OVER updates IS DISTINCT FROM is_deleted OR lag(status) OVER updates IS DISTINCT FROM status
)
SELECT order_id, (row_number() OVER spells)::INT AS version, status AS order_status, is_deleted,
       updated_at AS valid_from, lead(updated_at) OVER spells AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW spells AS (PARTITION BY order_id ORDER BY updated_at, update_id)
