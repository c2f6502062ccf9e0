-- The raw itineraries and legs of each planner answer; an itinerary without legs has one row with a null leg.
WITH answers AS (
    SELECT DISTINCT plan_id,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.data.plan.itineraries[*]') AS items
    FROM plan_responses
), options AS (
    SELECT plan_id, generate_subscripts(items, 1) - 1 AS itin_pos, unnest(items) AS itinerary FROM answers
), padded AS (
    SELECT *, coalesce(nullif(json_extract(itinerary, '$.legs[*]'), []), [NULL]) AS legs FROM options
)
SELECT plan_id, itin_pos, itinerary, generate_subscripts(legs, 1) - 1 AS leg_pos, unnest(legs) AS leg FROM padded
