-- uses: lone_gift_steps, open_years
SELECT s.*
FROM lone_gift_steps s JOIN open_years USING (snapshot_date)
WHERE annee_financiere = open_year AND entite_politique <> parti_origine
