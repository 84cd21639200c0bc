-- with: labelled
SELECT * FROM labelled WHERE plan_norm <> 'Coach/Staff'
