$master,
observations AS (SELECT {population: population} AS grp, response = 'yes' AS responder, percentage AS value FROM arms),
$mann_whitney
